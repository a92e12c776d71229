-- Each member change with the name of its team as of the change: latest team event at or before it.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(key) AS k, decode(value) AS v
           FROM change_log WHERE topic IN ('dbserver1.mydb.Member', 'dbserver1.mydb.Team') AND value IS NOT NULL),
j AS (SELECT * FROM r WHERE json_valid(v)),
e AS (SELECT topic, "partition", "offset", k,
        CASE WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.schema') IS NOT NULL AND json_type(v, '$.payload') IS NOT NULL
             THEN CASE WHEN json_type(v, '$.payload') <> 'NULL' THEN json_extract(v, '$.payload') END
             ELSE v END AS e FROM j),
ev AS (SELECT *, CASE WHEN json_type(e, '$.op') = 'VARCHAR' THEN json_extract_string(e, '$.op') END AS op,
              CASE WHEN json_type(e, '$.ts_ms') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '$.ts_ms') AS BIGINT) END AS ts_ms,
              json_extract(e, '$.after') AS a
       FROM e WHERE json_type(e) = 'OBJECT'),
teams AS (SELECT CASE WHEN json_valid(k) AND json_type(k, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(k, '$.id') AS BIGINT) END AS id,
                 ts_ms, "offset", CASE WHEN op IS DISTINCT FROM 'd' THEN json_extract_string(a, '$.name') END AS name
          FROM ev WHERE topic = 'dbserver1.mydb.Team'),
members AS (SELECT "partition", "offset", ts_ms,
                   json_extract_string(a, '$.id') AS id_text, json_extract_string(a, '$.teamId') AS team_text,
                   json_extract_string(a, '$.firstName') AS first_name, json_extract_string(a, '$.lastName') AS last_name
            FROM ev WHERE topic = 'dbserver1.mydb.Member' AND op IS DISTINCT FROM 'd' AND json_type(a) = 'OBJECT'),
m AS (SELECT *, CASE WHEN regexp_full_match(id_text, '-?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS member_id,
             CASE WHEN regexp_full_match(team_text, '-?[0-9]+') THEN TRY_CAST(team_text AS BIGINT) END AS team_id
      FROM members)
SELECT m."partition", m."offset", m.member_id, m.first_name, m.last_name, m.team_id,
       (arg_max({'name': t.name}, {'ts': t.ts_ms, 'o': t."offset"}) FILTER (WHERE t.id IS NOT NULL)).name AS team_name, m.ts_ms
FROM m LEFT JOIN teams t ON t.id = m.team_id AND t.ts_ms <= m.ts_ms
GROUP BY m."partition", m."offset", m.member_id, m.first_name, m.last_name, m.team_id, m.ts_ms
