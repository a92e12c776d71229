-- Typed fields of each action's nested object; integers from JSON integers or decimal-integer text.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", decode(value) AS v
  FROM producer_log WHERE topic = 'RandomProducerAction'
), j AS (
  SELECT "partition", "offset", CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS v FROM r
)
SELECT "partition", "offset",
  CASE WHEN json_type(v, '$.operation') = 'VARCHAR' THEN json_extract_string(v, '$.operation') END AS operation,
  CASE WHEN json_type(v, '$.clazz') = 'VARCHAR' THEN json_extract_string(v, '$.clazz') END AS clazz,
  CASE WHEN json_type(v, '$.object.id') IN ('UBIGINT', 'BIGINT')
         OR (json_type(v, '$.object.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.object.id'), '-?[0-9]+'))
       THEN TRY_CAST(json_extract_string(v, '$.object.id') AS BIGINT) END AS object_id,
  CASE WHEN json_type(v, '$.object.teamId') IN ('UBIGINT', 'BIGINT')
         OR (json_type(v, '$.object.teamId') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.object.teamId'), '-?[0-9]+'))
       THEN TRY_CAST(json_extract_string(v, '$.object.teamId') AS BIGINT) END AS team_id,
  CASE WHEN json_type(v, '$.object.age') IN ('UBIGINT', 'BIGINT')
         OR (json_type(v, '$.object.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.object.age'), '-?[0-9]+'))
       THEN TRY_CAST(json_extract_string(v, '$.object.age') AS INTEGER) END AS age,
  CASE WHEN json_type(v, '$.object.country') = 'VARCHAR' THEN json_extract_string(v, '$.object.country') END AS country
FROM j
