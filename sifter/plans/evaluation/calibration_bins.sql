SELECT run, least(floor(p1 * 10), 9)::INT AS bin, count(*) AS n, avg(p1) AS mean_p1,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM {{_dev_eval}} GROUP BY 1, 2
