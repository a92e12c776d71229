-- Median broker request time per request type per minute, last value carried forward, 2026-03-02..04.
WITH rd AS (
  SELECT ts, agent_url, attributes, split_part(mbean, ':', 1) AS domain,
         map_from_entries(list_transform(string_split(regexp_extract(mbean, '^[^:]*:(.*)$', 1), ','),
           lambda p: {'key': split_part(p, '=', 1), 'value': substr(p, length(split_part(p, '=', 1)) + 2)})) AS props
  FROM jmx_readings
), ru AS (
  SELECT name, tag_keys, paths, field_name, split_part(mbean, ':', 1) AS domain,
         map_from_entries(list_transform(string_split(regexp_extract(mbean, '^[^:]*:(.*)$', 1), ','),
           lambda p: {'key': split_part(p, '=', 1), 'value': substr(p, length(split_part(p, '=', 1)) + 2)})) AS rprops,
         list_transform(list_filter(string_split(regexp_extract(mbean, '^[^:]*:(.*)$', 1), ','),
           lambda p: substr(p, length(split_part(p, '=', 1)) + 2) = '*'), lambda p: split_part(p, '=', 1)) AS wild
  FROM jmx_rules
), matched AS (
  SELECT rd.*, ru.name, ru.tag_keys, ru.paths, ru.field_name, ru.wild, ru.rprops
  FROM rd JOIN ru ON rd.domain = ru.domain AND list_sort(map_keys(rd.props)) = list_sort(map_keys(ru.rprops))
  WHERE list_aggregate(list_transform(map_keys(rd.props),
          lambda k: ru.rprops[k] = '*' OR ru.rprops[k] = rd.props[k]), 'bool_and')
), attrs AS (
  SELECT *, unnest(map_entries(attributes)) AS a FROM matched
), points AS (
  SELECT name AS measurement,
         map_concat(map(['jolokia_agent_url'], [agent_url]),
                    map_from_entries(list_filter(map_entries(props), lambda e: list_contains(tag_keys, e.key)))) AS tags,
         CASE WHEN field_name IS NULL THEN a.key ELSE
           replace(replace(replace(field_name,
             '$3', CASE WHEN len(wild) >= 3 THEN props[wild[3]] ELSE '$3' END),
             '$2', CASE WHEN len(wild) >= 2 THEN props[wild[2]] ELSE '$2' END),
             '$1', CASE WHEN len(wild) >= 1 THEN props[wild[1]] ELSE '$1' END) || '_' || a.key END AS field,
         TRY_CAST(a.value AS DOUBLE) AS value, ts
  FROM attrs
  WHERE (len(paths) = 0 OR list_contains(paths, a.key)) AND isfinite(TRY_CAST(a.value AS DOUBLE))
), med AS (
  SELECT tags['request'] AS request, time_bucket(INTERVAL '1 minute', ts) AS bucket_start, median(value) AS value
  FROM points WHERE measurement = 'broker_request' AND field = 'TotalTimeMs_Mean'
    AND ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'
  GROUP BY 1, 2
), grid AS (
  SELECT s.request, b.bucket_start, m.value
  FROM (SELECT DISTINCT request FROM med) s
  CROSS JOIN (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-04 23:59:00+00', INTERVAL '1 minute')) AS bucket_start) b
  LEFT JOIN med m ON m.request IS NOT DISTINCT FROM s.request AND m.bucket_start = b.bucket_start
)
SELECT request, bucket_start,
       last_value(value IGNORE NULLS) OVER (PARTITION BY request ORDER BY bucket_start
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM grid
