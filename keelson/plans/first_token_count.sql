-- Distinct metric records per first token (text before the first comma or space).
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") decode(value) AS v FROM metric_lines)
SELECT regexp_extract(v, '^[^, ]*') AS token, count(*) AS count FROM r GROUP BY 1
