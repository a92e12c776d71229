-- Entity logs read as tables: last valid record per (topic, key) by offset; tombstones remove the key.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "offset", decode(key) AS k, decode(value) AS v
  FROM producer_log WHERE topic IN ('Member', 'Address', 'Team') AND key IS NOT NULL
), ok AS (
  SELECT * FROM r WHERE v IS NULL OR json_valid(v)
), last AS (
  SELECT topic, k, max("offset") AS mo FROM ok GROUP BY topic, k
)
SELECT l.topic, TRY_CAST(l.k AS BIGINT) AS id, o.v AS value
FROM last l JOIN ok o ON o.topic = l.topic AND o.k = l.k AND o."offset" = l.mo
WHERE o.v IS NOT NULL
