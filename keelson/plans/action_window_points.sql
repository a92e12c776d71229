-- Actions per operation and per class in 20 s epoch-aligned windows, as metric points.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "timestamp", decode(value) AS v
  FROM producer_log WHERE topic = 'RandomProducerAction' AND value IS NOT NULL
), a AS (
  SELECT to_timestamp(floor(epoch_us("timestamp") / 20000000) * 20) AS window_start,
         CASE WHEN json_type(v, '$.operation') = 'VARCHAR' THEN json_extract_string(v, '$.operation') END AS operation,
         CASE WHEN json_type(v, '$.clazz') = 'VARCHAR' THEN json_extract_string(v, '$.clazz') END AS clazz
  FROM r WHERE json_valid(v)
)
SELECT 'kafka_consumer_ksql' AS measurement, 'OPERATION' AS tag_key, operation AS tag_value, window_start, count(*) AS count
FROM a GROUP BY operation, window_start
UNION ALL
SELECT 'kafka_consumer_ksql', 'CLAZZ', clazz, window_start, count(*) FROM a GROUP BY clazz, window_start
