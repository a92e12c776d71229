-- Member records that are JSON objects with an integer age above 18.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", decode(key) AS k, decode(value) AS v
  FROM producer_log WHERE topic = 'Member' AND value IS NOT NULL
), m AS (
  SELECT *, CASE WHEN json_type(v, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.age') AS INTEGER) END AS age
  FROM r WHERE json_valid(v) AND json_type(v) = 'OBJECT'
)
SELECT "partition", "offset", "timestamp", k AS key, v AS value FROM m WHERE age > 18
