WITH s AS (SELECT DISTINCT * FROM train_log WHERE kind = 'step'),
top AS (SELECT * FROM s QUALIFY attempt = max(attempt) OVER (PARTITION BY run, phase, epoch)),
f AS (SELECT *, CASE WHEN isnan(train_loss) OR isinf(train_loss) THEN NULL ELSE train_loss END AS fl,
             coalesce(isnan(train_loss) OR isinf(train_loss), false) AS bad FROM top)
SELECT run, phase, epoch, max(attempt) AS attempt, count(*)::INT AS n_steps, count(*) FILTER (WHERE bad)::INT AS n_nan,
       avg(fl) AS mean_loss, min(fl) AS min_loss, max(fl) AS max_loss
FROM f GROUP BY run, phase, epoch
