WITH e AS (SELECT * FROM {{_dev_eval}}),
t AS (SELECT DISTINCT run, round(k * 0.05, 2)::DOUBLE AS threshold FROM e, range(1, 20) r(k)),
m AS (
    SELECT t.run, t.threshold,
           count(*) FILTER (WHERE e.p1 >= t.threshold AND e.label = 1) AS tp,
           count(*) FILTER (WHERE e.p1 >= t.threshold AND e.label <> 1) AS fp,
           count(*) FILTER (WHERE e.p1 < t.threshold AND e.label = 1) AS fn
    FROM t JOIN e USING (run) GROUP BY t.run, t.threshold
)
SELECT run, threshold, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM m
