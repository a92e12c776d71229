-- Per operation: actions whose object has a non-null teamId, and all actions.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") decode(value) AS v
  FROM producer_log WHERE topic = 'RandomProducerAction' AND value IS NOT NULL
)
SELECT CASE WHEN json_type(v, '$.operation') = 'VARCHAR' THEN json_extract_string(v, '$.operation') END AS operation,
       count(*) FILTER (WHERE json_type(v, '$.object.teamId') IS NOT NULL AND json_type(v, '$.object.teamId') <> 'NULL') AS n_team_id,
       count(*) AS n
FROM r WHERE json_valid(v) GROUP BY 1
