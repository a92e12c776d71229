-- Each distinct change record reduced to time, operation and table (payload of wrapped values).
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS v FROM change_log),
j AS (SELECT topic, "partition", "offset", CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS v FROM r),
e AS (SELECT topic, "partition", "offset",
        CASE WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.schema') IS NOT NULL AND json_type(v, '$.payload') IS NOT NULL
             THEN CASE WHEN json_type(v, '$.payload') <> 'NULL' THEN json_extract(v, '$.payload') END
             ELSE v END AS e
      FROM j)
SELECT topic, "partition", "offset",
  CASE WHEN json_type(e, '$.ts_ms') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '$.ts_ms') AS BIGINT) END AS time_ms,
  CASE WHEN json_type(e, '$.op') = 'VARCHAR' THEN json_extract_string(e, '$.op') END AS op,
  CASE WHEN json_type(e, '$.source.table') = 'VARCHAR' THEN json_extract_string(e, '$.source.table') END AS table_name
FROM e
