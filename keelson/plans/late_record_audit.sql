-- Records more than 4 h behind the newest earlier timestamp of their topic partition.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM producer_log
), w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM r
)
SELECT topic, "partition", "offset", "timestamp", max_seen,
       (epoch_us(max_seen) - epoch_us("timestamp")) / 1e6 AS lateness_s
FROM w WHERE max_seen IS NOT NULL AND epoch_us("timestamp") < epoch_us(max_seen) - CAST(14400000000 AS BIGINT)
