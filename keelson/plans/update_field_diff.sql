-- Update events with the columns of the before image (in its order) whose text differs in the after image.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS v FROM change_log),
j AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS jv FROM r),
e AS (SELECT topic, "partition", "offset",
        CASE WHEN json_type(jv) = 'OBJECT' AND json_type(jv, '$.schema') IS NOT NULL AND json_type(jv, '$.payload') IS NOT NULL
             THEN CASE WHEN json_type(jv, '$.payload') <> 'NULL' THEN json_extract(jv, '$.payload') END
             ELSE jv END AS e FROM j),
u AS (SELECT *, json_extract(e, '$.before') AS b, json_extract(e, '$.after') AS a FROM e
      WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.op') = 'VARCHAR' AND json_extract_string(e, '$.op') = 'u'),
d AS (SELECT *,
        list_filter(CASE WHEN json_type(b) = 'OBJECT' THEN json_keys(b) ELSE [] END,
                    lambda k: (json_type(a, '$."' || k || '"') IS NULL)
                           OR coalesce(json_extract_string(b, '$."' || k || '"'), 'null')
                              <> coalesce(json_extract_string(a, '$."' || k || '"'), 'null')) AS changed,
        coalesce(json_extract_string(a, '$.id'), json_extract_string(b, '$.id')) AS id_text
      FROM u)
SELECT topic, "partition", "offset",
       CASE WHEN json_type(e, '$.source.table') = 'VARCHAR' THEN json_extract_string(e, '$.source.table') END AS table_name,
       CASE WHEN regexp_full_match(id_text, '-?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS id,
       changed, CAST(len(changed) AS INTEGER) AS nb_changes
FROM d
