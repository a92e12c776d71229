-- Member records that are JSON objects: epoch-ms time and key first, then typed fields.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", decode(key) AS k, decode(value) AS v
  FROM producer_log WHERE topic = 'Member' AND value IS NOT NULL
)
SELECT epoch_us("timestamp") // 1000 AS rowtime, k AS rowkey,
       CASE WHEN json_type(v, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(v, '$.firstname') = 'VARCHAR' THEN json_extract_string(v, '$.firstname') END AS firstname,
       CASE WHEN json_type(v, '$.lastname') = 'VARCHAR' THEN json_extract_string(v, '$.lastname') END AS lastname,
       CASE WHEN json_type(v, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.age') AS INTEGER) END AS age,
       "partition", "offset"
FROM r WHERE json_valid(v) AND json_type(v) = 'OBJECT'
