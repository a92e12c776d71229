-- Tables after applying the actions in (timestamp, partition, offset) order: the last action per row wins, deletes remove.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", decode(value) AS v
  FROM producer_log WHERE topic = 'RandomProducerAction' AND value IS NOT NULL
), a AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_type(v, '$.operation') = 'VARCHAR' THEN json_extract_string(v, '$.operation') END AS operation,
         CASE WHEN json_type(v, '$.clazz') = 'VARCHAR' THEN json_extract_string(v, '$.clazz') END AS clazz,
         CASE WHEN json_type(v, '$.object.id') IN ('UBIGINT', 'BIGINT')
                OR (json_type(v, '$.object.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.object.id'), '-?[0-9]+'))
              THEN TRY_CAST(json_extract_string(v, '$.object.id') AS BIGINT) END AS id,
         json_extract(v, '$.object') AS obj
  FROM r WHERE json_valid(v)
), last AS (
  SELECT clazz, id,
         arg_max({'del': coalesce(operation IN ('DELETE_TEAM', 'DELETE_MEMBER'), false), 'obj': obj},
                 {'t': "timestamp", 'p': "partition", 'o': "offset"}) AS l
  FROM a WHERE clazz IN ('Member', 'Team', 'Address') AND id IS NOT NULL GROUP BY 1, 2
)
SELECT clazz AS table_name, id,
       CASE WHEN json_type(l.obj) = 'OBJECT' THEN map_from_entries(list_transform(json_keys(l.obj),
            lambda k: {'key': k, 'value': json_extract_string(l.obj, '$."' || k || '"')})) END AS row
FROM last WHERE NOT l.del
