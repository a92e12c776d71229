-- Distinct metric records per first token in 10 s epoch-aligned windows of record time.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") "timestamp", decode(value) AS v FROM metric_lines),
t AS (SELECT regexp_extract(v, '^[^, ]*') AS token, CAST(floor(epoch_us("timestamp") / 10000000) AS BIGINT) * 10 AS s FROM r)
SELECT token, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, count(*) AS count,
       '[' || token || '@' || CAST(s * 1000 AS VARCHAR) || '/' || CAST((s + 10) * 1000 AS VARCHAR) || ']' AS window_key
FROM t GROUP BY token, s
