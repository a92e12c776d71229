-- One metric line per change event of the dbserver1.mydb topics: table, operation, id and changed columns.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS v FROM change_log
           WHERE regexp_matches(topic, '^dbserver1\.mydb\..+')),
j AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS jv FROM r),
e AS (SELECT topic, "partition", "offset",
        CASE WHEN json_type(jv) = 'OBJECT' AND json_type(jv, '$.schema') IS NOT NULL AND json_type(jv, '$.payload') IS NOT NULL
             THEN CASE WHEN json_type(jv, '$.payload') <> 'NULL' THEN json_extract(jv, '$.payload') END
             ELSE jv END AS e FROM j),
ok AS (SELECT *, json_extract(e, '$.before') AS b, json_extract(e, '$.after') AS a,
              json_extract_string(e, '$.op') AS op, json_extract_string(e, '$.source.table') AS tbl,
              json_extract_string(e, '$.ts_ms') || '000000' AS t
       FROM e WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.op') IS NOT NULL AND json_type(e, '$.source') IS NOT NULL
         AND json_type(e, '$.before') IS NOT NULL AND json_type(e, '$.source.table') IS NOT NULL
         AND json_type(e, '$.ts_ms') IS NOT NULL),
d AS (SELECT *,
        list_filter(CASE WHEN json_type(b) = 'OBJECT' THEN json_keys(b) ELSE [] END,
                    lambda k: (json_type(a, '$."' || k || '"') IS NULL)
                           OR coalesce(json_extract_string(b, '$."' || k || '"'), 'null')
                              <> coalesce(json_extract_string(a, '$."' || k || '"'), 'null')) AS changed,
        CASE WHEN json_extract_string(a, '$.id') IS NOT NULL THEN ',id=' || json_extract_string(a, '$.id') ELSE '' END AS aid,
        CASE WHEN json_extract_string(b, '$.id') IS NOT NULL THEN ',id=' || json_extract_string(b, '$.id') ELSE '' END AS bid
      FROM ok)
SELECT topic, "partition", "offset",
       CASE WHEN op = 'u' THEN 'cdc,table=' || tbl || ',operation=update' || aid
                               || array_to_string(list_transform(changed, lambda c: ',' || c || '=updated'), '')
                               || ' nbChanges=' || CAST(len(changed) AS VARCHAR) || ',found=1 ' || t
            WHEN op = 'd' THEN 'cdc,table=' || tbl || ',operation=delete' || bid || ' found=1 ' || t
            ELSE 'cdc,table=' || tbl || ',operation=insert' || aid || ' found=1 ' || t END AS line
FROM d
