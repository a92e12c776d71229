-- Each readable action as an entity record (tombstone for deletes) and an audit record.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", decode(value) AS v
  FROM producer_log WHERE topic = 'RandomProducerAction' AND value IS NOT NULL
), a AS (
  SELECT "partition", "offset", v,
         CASE WHEN json_type(v, '$.operation') = 'VARCHAR' THEN json_extract_string(v, '$.operation') END AS operation,
         CASE WHEN json_type(v, '$.clazz') = 'VARCHAR' THEN json_extract_string(v, '$.clazz') END AS clazz
  FROM r WHERE json_valid(v)
)
SELECT "partition" AS src_partition, "offset" AS src_offset, 'entity' AS kind, clazz AS out_topic,
       json_extract_string(v, '$.object.id') AS key,
       CASE WHEN coalesce(operation IN ('DELETE_TEAM', 'DELETE_MEMBER'), false) THEN NULL
            ELSE CAST(json_extract(v, '$.object') AS VARCHAR) END AS value
FROM a
UNION ALL
SELECT "partition", "offset", 'audit', 'RandomProducerAction', NULL, v FROM a
