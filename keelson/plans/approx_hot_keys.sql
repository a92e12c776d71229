-- Exact shares of keys carrying at least 1% of their entity topic's keyed records.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, decode(key) AS k
  FROM producer_log WHERE topic IN ('Member', 'Address', 'Team') AND key IS NOT NULL
), c AS (SELECT topic, k, count(*) AS n FROM r GROUP BY topic, k),
t AS (SELECT topic, sum(n) AS total FROM c GROUP BY topic)
SELECT c.topic, c.k AS key, c.n / t.total AS share FROM c JOIN t USING (topic) WHERE c.n / t.total >= 0.01
