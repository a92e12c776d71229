-- Distinct metric-log records at or past the committed positions {0: 1000, 3: 50}.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM metric_lines)
SELECT * FROM r
WHERE "offset" >= CASE "partition" WHEN 0 THEN 1000 WHEN 3 THEN 50 ELSE 0 END
