-- Member records per last name in 20 s windows advancing by 20 s, aligned to the epoch.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "timestamp", decode(value) AS v
  FROM producer_log WHERE topic = 'Member' AND value IS NOT NULL
), m AS (
  SELECT CASE WHEN json_type(v, '$.lastname') = 'VARCHAR' THEN json_extract_string(v, '$.lastname') END AS lastname,
         to_timestamp(floor(epoch_us("timestamp") / 20000000) * 20) AS window_start
  FROM r WHERE json_valid(v) AND json_type(v) = 'OBJECT'
)
SELECT lastname, window_start, window_start + INTERVAL 20 SECOND AS window_end, count(*) AS count
FROM m GROUP BY lastname, window_start
