WITH e AS (
    SELECT *, coalesce(isnan(train_loss) OR isinf(train_loss), false)
              OR coalesce(isnan(val_loss) OR isinf(val_loss), false) AS bad
    FROM {{ingest_train_log}}
), g AS (
    SELECT run, phase, min(epoch) FILTER (WHERE bad) AS first_bad_epoch, count(*) FILTER (WHERE bad) AS n_bad,
           max(epoch) FILTER (WHERE NOT bad) AS last_good
    FROM e GROUP BY run, phase
)
SELECT run, phase, first_bad_epoch::INT AS first_bad_epoch, n_bad::INT AS n_bad,
       last_good IS NULL OR last_good < first_bad_epoch AS all_bad_after
FROM g WHERE n_bad > 0
