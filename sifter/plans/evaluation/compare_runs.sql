WITH e AS (SELECT * FROM {{_dev_eval}}),
p AS (
    SELECT a.run AS run_a, b.run AS run_b, count(*) AS n,
           count(*) FILTER (WHERE a.predicted = a.label AND b.predicted <> b.label) AS only_a,
           count(*) FILTER (WHERE a.predicted <> a.label AND b.predicted = b.label) AS only_b,
           count(*) FILTER (WHERE a.predicted = 1 AND a.label = 1) AS tp_a,
           count(*) FILTER (WHERE a.predicted <> a.label) AS wrong_a,
           count(*) FILTER (WHERE b.predicted = 1 AND b.label = 1) AS tp_b,
           count(*) FILTER (WHERE b.predicted <> b.label) AS wrong_b
    FROM e a JOIN e b ON a.post_id = b.post_id AND a.run < b.run GROUP BY ALL
)
SELECT run_a, run_b, n, only_a, only_b,
       coalesce(2 * tp_a / nullif(2 * tp_a + wrong_a, 0), 0.0) AS f1_a,
       coalesce(2 * tp_b / nullif(2 * tp_b + wrong_b, 0), 0.0) AS f1_b,
       (only_a - only_b) ** 2 / nullif(only_a + only_b, 0) AS statistic
FROM p
