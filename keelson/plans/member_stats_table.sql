-- Age statistics per last name over distinct member records that are JSON objects.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") decode(value) AS v
  FROM producer_log WHERE topic = 'Member' AND value IS NOT NULL
), m AS (
  SELECT CASE WHEN json_type(v, '$.lastname') = 'VARCHAR' THEN json_extract_string(v, '$.lastname') END AS lastname,
         CASE WHEN json_type(v, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.age') AS INTEGER) END AS age
  FROM r WHERE json_valid(v) AND json_type(v) = 'OBJECT'
)
SELECT lastname,
       CASE WHEN count(age) > 0 THEN CAST(trunc(sum(age) / count(age)) AS BIGINT) END AS average,
       CAST(sum(age) AS BIGINT) AS sum_age, count(age) AS n, max(age) AS max_age, min(age) AS min_age
FROM m GROUP BY lastname
