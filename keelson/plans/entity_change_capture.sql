-- Change events from successive versions of each entity key, with a tombstone row after each delete.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "offset", "timestamp", decode(key) AS k, decode(value) AS v
  FROM producer_log WHERE topic IN ('Member', 'Address', 'Team') AND key IS NOT NULL
), ok AS (
  SELECT * FROM r WHERE v IS NULL OR json_valid(v)
), l AS (
  SELECT *, lag(v) OVER (PARTITION BY topic, k ORDER BY "offset") AS pv FROM ok
), c AS (
  SELECT *,
    CASE WHEN v IS NOT NULL AND pv IS NULL THEN 'c'
         WHEN v IS NOT NULL AND pv IS NOT NULL AND
              (CASE WHEN json_type(v) = 'OBJECT'
                    THEN CAST(list_sort(list_transform(json_keys(v), lambda x: x || '=' || CAST(json_extract(v, '$."' || x || '"') AS VARCHAR))) AS VARCHAR)
                    ELSE CAST(json(v) AS VARCHAR) END)
              IS DISTINCT FROM
              (CASE WHEN json_type(pv) = 'OBJECT'
                    THEN CAST(list_sort(list_transform(json_keys(pv), lambda x: x || '=' || CAST(json_extract(pv, '$."' || x || '"') AS VARCHAR))) AS VARCHAR)
                    ELSE CAST(json(pv) AS VARCHAR) END) THEN 'u'
         WHEN v IS NULL AND pv IS NOT NULL THEN 'd' END AS op
  FROM l
), ev AS (
  SELECT topic, k, "offset", "timestamp", op, false AS tombstone,
         CASE WHEN op <> 'c' THEN pv END AS before, CASE WHEN op <> 'd' THEN v END AS after
  FROM c WHERE op IS NOT NULL
  UNION ALL
  SELECT topic, k, "offset", "timestamp", NULL, true, NULL, NULL FROM c WHERE op = 'd'
)
SELECT topic, CASE WHEN regexp_full_match(k, '-?[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS id, op, tombstone,
       before, after, epoch_us("timestamp") // 1000 AS ts_ms, "offset"
FROM ev
