WITH f AS (SELECT run, f1 AS f1_1 FROM {{class_metrics}} WHERE class = 1),
l AS (SELECT run, batch_mean AS loss FROM {{batch_mean_loss}})
SELECT run, f1_1, loss, (row_number() OVER (ORDER BY f1_1 DESC, loss ASC, run ASC))::INT AS rank
FROM f JOIN l USING (run)
