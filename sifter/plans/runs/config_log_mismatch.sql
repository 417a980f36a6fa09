WITH c AS (SELECT run FROM {{load_run_configs}}), l AS (SELECT DISTINCT run FROM train_log)
SELECT run, 'no_log' AS issue FROM c WHERE run NOT IN (SELECT run FROM l)
UNION ALL
SELECT run, 'no_config' FROM l WHERE run NOT IN (SELECT run FROM c)
