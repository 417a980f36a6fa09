WITH c AS (SELECT run, unnest([0, 1]) AS class FROM {{_dev_eval}} GROUP BY run),
m AS (
    SELECT c.run, c.class::INT AS class,
           count(*) FILTER (WHERE e.predicted = c.class AND e.label = c.class) AS tp,
           count(*) FILTER (WHERE e.predicted = c.class AND e.label <> c.class) AS fp,
           count(*) FILTER (WHERE e.label = c.class AND e.predicted <> c.class) AS fn
    FROM c JOIN {{_dev_eval}} e USING (run) GROUP BY c.run, c.class
)
SELECT run, class, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM m
