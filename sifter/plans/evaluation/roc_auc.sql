WITH e AS (SELECT * FROM {{_dev_eval}}),
pairs AS (
    SELECT p.run, sum(CASE WHEN p.p1 > n.p1 THEN 1.0 WHEN p.p1 = n.p1 THEN 0.5 ELSE 0 END) AS wins
    FROM e p JOIN e n ON p.run = n.run AND p.label = 1 AND n.label = 0 GROUP BY p.run
), counts AS (
    SELECT run, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
    FROM e GROUP BY run
)
SELECT run, n_pos, n_neg,
       CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL ELSE wins / (n_pos * n_neg) END AS auc
FROM counts LEFT JOIN pairs USING (run)
