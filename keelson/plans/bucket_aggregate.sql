-- Per minute and image: n, mean, sum, max, median and last container CPU.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp",
         regexp_replace(decode(value), '^\s+|\s+$', '', 'g') AS line
  FROM metric_lines
), s AS (
  SELECT *, regexp_extract(line, '^((?:[^ \\]|\\.)+) ((?:[^ "\\]|\\.|"(?:[^"\\]|\\.)*")+)(?: (-?[0-9]+))?$',
                           ['head', 'fields', 't']) AS p
  FROM r WHERE regexp_full_match(line, '((?:[^ \\]|\\.)+) ((?:[^ "\\]|\\.|"(?:[^"\\]|\\.)*")+)(?: (-?[0-9]+))?')
), tok AS (
  SELECT "partition", "offset", "timestamp", p.t AS t,
         regexp_extract_all(p.head, '(?:[^,\\]|\\.)+') AS ht,
         regexp_extract_all(p.fields, '(?:[^,"\\]|\\.|"(?:[^"\\]|\\.)*")+') AS ft
  FROM s
), lines AS (
  SELECT "partition", "offset", "timestamp",
         regexp_replace(ht[1], '\\([ ,=])', '\1', 'g') AS measurement,
         list_transform(ht[2:], lambda x: {'key': regexp_replace(regexp_extract(x, '^((?:[^=\\]|\\.)+)=(.*)$', 1), '\\([ ,=])', '\1', 'g'),
                                      'value': regexp_replace(regexp_extract(x, '^((?:[^=\\]|\\.)+)=(.*)$', 2), '\\([ ,=])', '\1', 'g'),
                                      'ok': regexp_full_match(x, '((?:[^=\\]|\\.)+)=(.*)')}) AS tags,
         list_transform(ft, lambda x: {'k': regexp_extract(x, '^((?:[^=\\]|\\.)+)=(.*)$', 1),
                                  'raw': regexp_extract(x, '^((?:[^=\\]|\\.)+)=(.*)$', 2),
                                  'ok': regexp_full_match(x, '((?:[^=\\]|\\.)+)=(.*)')}) AS fs,
         CASE WHEN t <> '' THEN TRY_CAST(t AS BIGINT) ELSE epoch_us("timestamp") * 1000 END AS ts_ns
  FROM tok
), typed AS (
  SELECT *, list_transform(fs, lambda f: {
           'field': regexp_replace(f.k, '\\([ ,=])', '\1', 'g'),
           'v_double': CASE WHEN NOT regexp_full_match(f.raw, '"((?:[^"\\]|\\.)*)"') AND NOT regexp_full_match(f.raw, '-?[0-9]+i')
                             AND regexp_full_match(f.raw, '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                            THEN TRY_CAST(f.raw AS DOUBLE) END,
           'v_long': CASE WHEN regexp_full_match(f.raw, '-?[0-9]+i') THEN TRY_CAST(rtrim(f.raw, 'i') AS BIGINT) END,
           'v_string': CASE WHEN regexp_full_match(f.raw, '"((?:[^"\\]|\\.)*)"')
                            THEN regexp_replace(f.raw[2:-2], '\\(["\\])', '\1', 'g') END,
           'ok': f.ok AND f.k <> ''}) AS fields
  FROM lines
), good AS (
  SELECT * FROM typed
  WHERE measurement <> '' AND len(fields) > 0 AND ts_ns IS NOT NULL
    AND list_aggregate(list_transform(tags, lambda x: x.ok AND x.key <> ''), 'bool_and') IS NOT FALSE
    AND list_aggregate(list_transform(fields, lambda x: x.ok AND (x.v_double IS NOT NULL OR x.v_long IS NOT NULL OR x.v_string IS NOT NULL)), 'bool_and')
    AND len(list_distinct(list_transform(tags, lambda x: x.key))) = len(tags)
), exploded AS (
  SELECT "partition", "offset", "timestamp", measurement,
         list_sort(list_transform(tags, lambda x: {'key': x.key, 'value': x.value})) AS tag_entries,
         unnest(fields) AS f, ts_ns
  FROM good
), ranked AS (
  SELECT measurement, tag_entries, f.field AS field, f.v_double AS v_double, f.v_long AS v_long, f.v_string AS v_string, ts_ns,
         row_number() OVER (PARTITION BY measurement, tag_entries, f.field, ts_ns
                            ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM exploded
), points AS (
  SELECT measurement, map_from_entries(tag_entries) AS tags, field, v_double, v_long, v_string, ts_ns,
         make_timestamp(ts_ns // 1000) AS ts, coalesce(v_double, CAST(v_long AS DOUBLE)) AS value
  FROM ranked WHERE rn = 1
)
SELECT time_bucket(INTERVAL '1 minute', ts) AS bucket_start, tags['container_image'] AS container_image,
       count(value) AS n, avg(value) AS mean, sum(value) AS sum, max(value) AS max, median(value) AS median,
       arg_max(value, {'t': ts_ns, 'v': value}) AS last
FROM points WHERE measurement = 'docker_container_cpu' AND field = 'usage_percent' AND tags['cpu'] = 'cpu-total'
GROUP BY 1, 2
