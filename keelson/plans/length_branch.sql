-- Each distinct metric record routed by the length of its value: by 3, else by 5, else neither.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", length(decode(value)) AS n FROM metric_lines)
SELECT "partition", "offset",
       CASE WHEN n % 3 = 0 THEN 'telegraf-length-divisible-by-3'
            WHEN n % 5 = 0 THEN 'telegraf-length-divisible-by-5'
            ELSE 'telegraf-length-divisible-by-neither-3-nor-5' END AS branch
FROM r
