WITH t AS (
    SELECT run, phase, epoch,
           CASE WHEN val_loss IS NULL OR isnan(val_loss) OR isinf(val_loss) THEN NULL ELSE val_loss END AS v, stopped
    FROM {{early_stop_trace}}
    UNION ALL
    SELECT run, phase, epoch, v, false FROM {{_finite_val}} WHERE phase NOT IN ('train', 'combined')
), s AS (
    SELECT run, phase, max(epoch) AS last_epoch, min(epoch) FILTER (WHERE stopped) AS stop_epoch FROM t GROUP BY run, phase
), b AS (
    SELECT t.run, t.phase, first(t.epoch ORDER BY t.v, t.epoch) AS best_epoch, min(t.v) AS best_val_loss
    FROM t JOIN s USING (run, phase)
    WHERE t.v IS NOT NULL AND (s.stop_epoch IS NULL OR t.epoch <= s.stop_epoch)
    GROUP BY t.run, t.phase
)
SELECT s.run, s.phase, s.last_epoch::INT AS last_epoch, b.best_epoch::INT AS best_epoch, b.best_val_loss,
       s.stop_epoch::INT AS stop_epoch
FROM s LEFT JOIN b USING (run, phase)
