-- Per member record, the statistics of its last name over records up to it in (timestamp, partition, offset) order.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", decode(value) AS v
  FROM producer_log WHERE topic = 'Member' AND value IS NOT NULL
), m AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_type(v, '$.lastname') = 'VARCHAR' THEN json_extract_string(v, '$.lastname') END AS lastname,
         CASE WHEN json_type(v, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.age') AS INTEGER) END AS age
  FROM r WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), w AS (
  SELECT "partition", "offset", lastname,
         count(age) OVER s AS n, CAST(sum(age) OVER s AS BIGINT) AS sum_age, max(age) OVER s AS max_age, min(age) OVER s AS min_age
  FROM m WHERE age IS NOT NULL
  WINDOW s AS (PARTITION BY lastname ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT "partition", "offset", lastname, CAST(trunc(sum_age / n) AS BIGINT) AS average, sum_age, n, max_age, min_age FROM w
