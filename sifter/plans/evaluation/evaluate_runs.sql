WITH m AS (SELECT * FROM {{class_metrics}})
SELECT run, 'precision' AS metric, class, precision AS value FROM m
UNION ALL SELECT run, 'recall', class, recall FROM m
UNION ALL SELECT run, 'f1', class, f1 FROM m
UNION ALL
SELECT run, 'loss', NULL::INT, batch_mean FROM {{batch_mean_loss}}
