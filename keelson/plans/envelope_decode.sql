-- Typed envelope rows of readable change-log values; both tombstone forms give tombstone = true.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS v FROM change_log),
j AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS jv FROM r WHERE v IS NULL OR json_valid(v)),
w AS (SELECT *, coalesce(json_type(jv) = 'OBJECT' AND json_type(jv, '$.schema') IS NOT NULL AND json_type(jv, '$.payload') IS NOT NULL, false) AS wr
      FROM j),
e AS (SELECT topic, "partition", "offset", wr,
             v IS NULL OR (wr AND json_type(jv, '$.payload') = 'NULL') AS tomb,
             CASE WHEN wr THEN json_extract(jv, '$.payload') ELSE jv END AS e
      FROM w),
g AS (SELECT * FROM e WHERE tomb OR json_type(e) = 'OBJECT')
SELECT topic, "partition", "offset", tomb AS tombstone,
  CASE WHEN NOT tomb THEN wr END AS wrapped,
  CASE WHEN NOT tomb AND json_type(e, '$.op') = 'VARCHAR' THEN json_extract_string(e, '$.op') END AS op,
  CASE WHEN NOT tomb AND json_type(e, '$.ts_ms') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '$.ts_ms') AS BIGINT) END AS ts_ms,
  CASE WHEN NOT tomb AND json_type(e, '$.source.table') = 'VARCHAR' THEN json_extract_string(e, '$.source.table') END AS table_name,
  CASE WHEN NOT tomb AND json_type(e, '$.source.file') = 'VARCHAR' THEN json_extract_string(e, '$.source.file') END AS file,
  CASE WHEN NOT tomb AND json_type(e, '$.source.pos') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '$.source.pos') AS BIGINT) END AS pos,
  CASE WHEN NOT tomb AND json_type(e, '$.source.row') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '$.source.row') AS INTEGER) END AS row_no,
  CASE WHEN NOT tomb AND json_type(e, '$.source.snapshot') = 'BOOLEAN' THEN CAST(json_extract_string(e, '$.source.snapshot') AS BOOLEAN) END AS snapshot,
  CASE WHEN NOT tomb AND json_type(e, '$.before') = 'OBJECT' THEN map_from_entries(list_transform(json_keys(json_extract(e, '$.before')),
       lambda k: {'key': k, 'value': json_extract_string(e, '$.before."' || k || '"')})) END AS before,
  CASE WHEN NOT tomb AND json_type(e, '$.after') = 'OBJECT' THEN map_from_entries(list_transform(json_keys(json_extract(e, '$.after')),
       lambda k: {'key': k, 'value': json_extract_string(e, '$.after."' || k || '"')})) END AS after
FROM g
