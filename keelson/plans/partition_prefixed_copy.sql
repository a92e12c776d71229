-- Each distinct metric record with its value prefixed by its partition number.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM metric_lines)
SELECT "partition", "offset", key, CAST("partition" AS VARCHAR) || ' ' || decode(value) AS value FROM r
