-- The last record per (topic, partition, key) by offset, tombstones included.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_log)
SELECT topic, "partition", "offset", "timestamp", key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM r) WHERE rn = 1
