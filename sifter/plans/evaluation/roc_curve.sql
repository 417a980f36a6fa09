WITH e AS (SELECT * FROM {{_dev_eval}}),
t AS (SELECT DISTINCT run, p1 AS threshold FROM e),
c AS (SELECT run, count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn FROM e GROUP BY run)
SELECT t.run, t.threshold,
       CASE WHEN c.np = 0 THEN NULL ELSE count(*) FILTER (WHERE e.label = 1) / c.np END AS tpr,
       CASE WHEN c.nn = 0 THEN NULL ELSE count(*) FILTER (WHERE e.label = 0) / c.nn END AS fpr
FROM t JOIN c USING (run) JOIN e ON e.run = t.run AND e.p1 >= t.threshold
GROUP BY t.run, t.threshold, c.np, c.nn
