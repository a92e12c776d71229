-- Current members left-joined to the current team named by their integer teamId.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(key) AS k, decode(value) AS v
           FROM change_log),
j AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS jv FROM r WHERE v IS NULL OR json_valid(v)),
w AS (SELECT *, json_type(jv) = 'OBJECT' AND json_type(jv, '$.schema') IS NOT NULL AND json_type(jv, '$.payload') IS NOT NULL AS wrapped
      FROM j),
e AS (SELECT topic, "offset", k,
             v IS NULL OR (wrapped AND json_type(jv, '$.payload') = 'NULL') AS tomb,
             CASE WHEN wrapped THEN json_extract(jv, '$.payload') ELSE jv END AS e
      FROM w),
ev AS (SELECT topic, "offset",
              CASE WHEN json_valid(k) AND json_type(k, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(k, '$.id') AS BIGINT) END AS id,
              tomb OR coalesce(json_type(e, '$.op') = 'VARCHAR' AND json_extract_string(e, '$.op') = 'd', false) AS deleted,
              json_extract(e, '$.after') AS a,
              CASE WHEN json_type(e, '$.ts_ms') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '$.ts_ms') AS BIGINT) END AS ts_ms
       FROM e WHERE tomb OR json_type(e) = 'OBJECT'),
last AS (SELECT topic, id, arg_max({'deleted': deleted, 'a': a, 'ts_ms': ts_ms}, "offset") AS l FROM ev WHERE id IS NOT NULL GROUP BY 1, 2),
cur AS (SELECT string_split(topic, '.')[-1] AS table_name, id,
               CASE WHEN json_type(l.a) = 'OBJECT' THEN map_from_entries(list_transform(json_keys(l.a),
                    lambda k: {'key': k, 'value': json_extract_string(l.a, '$."' || k || '"')})) END AS row,
               l.ts_ms AS ts_ms
        FROM last WHERE NOT l.deleted), m AS (
  SELECT id AS member_id, row['firstName'] AS first_name, row['lastName'] AS last_name,
         CASE WHEN regexp_full_match(row['teamId'], '-?[0-9]+') THEN TRY_CAST(row['teamId'] AS BIGINT) END AS team_id
  FROM cur WHERE table_name = 'Member'
)
SELECT m.member_id, m.first_name, m.last_name, m.team_id, t.row['name'] AS team_name
FROM m LEFT JOIN cur t ON t.table_name = 'Team' AND t.id = m.team_id
