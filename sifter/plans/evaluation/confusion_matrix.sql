WITH runs AS (SELECT DISTINCT run FROM {{_dev_eval}}),
cells AS (SELECT run, l.label::INT AS label, p.predicted::INT AS predicted
          FROM runs, (SELECT unnest([0, 1]) AS label) l, (SELECT unnest([0, 1]) AS predicted) p)
SELECT c.run, c.label, c.predicted, count(e.post_id) AS n
FROM cells c LEFT JOIN {{_dev_eval}} e USING (run, label, predicted)
GROUP BY c.run, c.label, c.predicted
