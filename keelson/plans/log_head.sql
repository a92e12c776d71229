-- The first ten distinct metric-log records by offset, then partition.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM metric_lines)
SELECT topic, "partition", "offset", "timestamp", key, value,
       CAST(row_number() OVER (ORDER BY "offset", "partition") AS INTEGER) AS rank
FROM r ORDER BY "offset", "partition" LIMIT 10
