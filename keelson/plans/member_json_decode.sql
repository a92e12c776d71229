-- Member log values as typed fields; tombstones stay rows with null fields; non-objects give no row.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", decode(key) AS k, decode(value) AS v
  FROM producer_log WHERE topic = 'Member'
)
SELECT "partition", "offset",
  CASE WHEN regexp_full_match(k, '-?[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS key_id,
  v IS NULL AS tombstone,
  CASE WHEN json_type(v, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(v, '$.firstname') = 'VARCHAR' THEN json_extract_string(v, '$.firstname') END AS firstname,
  CASE WHEN json_type(v, '$.lastname') = 'VARCHAR' THEN json_extract_string(v, '$.lastname') END AS lastname,
  CASE WHEN json_type(v, '$.gender') = 'VARCHAR' THEN json_extract_string(v, '$.gender') END AS gender,
  CASE WHEN json_type(v, '$.phone') = 'VARCHAR' THEN json_extract_string(v, '$.phone') END AS phone,
  CASE WHEN json_type(v, '$.maritalStatus') = 'VARCHAR' THEN json_extract_string(v, '$.maritalStatus') END AS maritalStatus,
  CASE WHEN json_type(v, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.teamId') AS BIGINT) END AS teamId,
  CASE WHEN json_type(v, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.age') AS INTEGER) END AS age,
  CASE WHEN json_type(v, '$.role') = 'VARCHAR' THEN json_extract_string(v, '$.role') END AS role
FROM r WHERE v IS NULL OR (json_valid(v) AND json_type(v) = 'OBJECT')
