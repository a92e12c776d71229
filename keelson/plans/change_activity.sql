-- Row change events from applying the actions in (timestamp, partition, offset) order to initially empty tables.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", decode(value) AS v
  FROM producer_log WHERE topic = 'RandomProducerAction' AND value IS NOT NULL
), a AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS seq FROM r WHERE json_valid(v)
), p AS (
  SELECT seq, "timestamp" AS ts,
         CASE WHEN json_type(v, '$.clazz') = 'VARCHAR' THEN json_extract_string(v, '$.clazz') END AS clazz,
         CASE WHEN json_type(v, '$.object.id') IN ('UBIGINT', 'BIGINT')
                OR (json_type(v, '$.object.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.object.id'), '-?[0-9]+'))
              THEN TRY_CAST(json_extract_string(v, '$.object.id') AS BIGINT) END AS id,
         coalesce(json_type(v, '$.operation') = 'VARCHAR' AND json_extract_string(v, '$.operation') IN ('DELETE_TEAM', 'DELETE_MEMBER'), false) AS is_delete,
         json_extract(v, '$.object') AS obj
  FROM a
), l AS (
  SELECT *, lag(is_delete) OVER w AS prev_del, lag(obj) OVER w AS prev_obj, lag(seq) OVER w AS prev_seq
  FROM p WHERE clazz IN ('Member', 'Team', 'Address') AND id IS NOT NULL
  WINDOW w AS (PARTITION BY clazz, id ORDER BY seq)
), c AS (
  SELECT *, prev_seq IS NOT NULL AND NOT prev_del AS present,
         list_concat(
           list_filter(CASE WHEN json_type(obj) = 'OBJECT' THEN json_keys(obj) ELSE [] END,
             lambda k: json_type(prev_obj, '$."' || k || '"') IS NULL
                    OR coalesce(json_extract_string(prev_obj, '$."' || k || '"'), 'null')
                       <> coalesce(json_extract_string(obj, '$."' || k || '"'), 'null')),
           list_filter(CASE WHEN json_type(prev_obj) = 'OBJECT' THEN json_keys(prev_obj) ELSE [] END,
             lambda k: json_type(obj, '$."' || k || '"') IS NULL)) AS chg
  FROM l
), o AS (
  SELECT *, CASE WHEN NOT is_delete AND NOT present THEN 'insert'
                 WHEN NOT is_delete AND present AND len(chg) > 0 THEN 'update'
                 WHEN is_delete AND present THEN 'delete' END AS operation
  FROM c
)
SELECT seq, clazz AS table_name, operation, id,
       CASE WHEN operation = 'update' THEN chg ELSE [] END AS changed,
       CASE WHEN operation = 'update' THEN CAST(len(chg) AS INTEGER) END AS nb_changes, ts
FROM o WHERE operation IS NOT NULL
