WITH r AS (SELECT run, patience, final_patience FROM {{load_run_configs}}),
p AS (
    SELECT e.*, CASE WHEN phase = 'train' THEN coalesce(r.patience, 5) ELSE coalesce(r.final_patience, 3) END AS pat
    FROM {{_finite_val}} e LEFT JOIN r USING (run)
    WHERE phase IN ('train', 'combined')
), t AS (
    SELECT *, row_number() OVER w AS ord,
           min(v) OVER (PARTITION BY run, phase ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM p WINDOW w AS (PARTITION BY run, phase ORDER BY epoch)
), i AS (
    SELECT *, coalesce(v IS NOT NULL AND (prev IS NULL OR v < prev), false) AS improved FROM t
), c AS (
    SELECT *, (ord - coalesce(max(CASE WHEN improved THEN ord END) OVER (
        PARTITION BY run, phase ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0))::INT AS counter
    FROM i
)
SELECT run, phase, epoch, val_loss, improved, counter, improved AS checkpoint, counter >= pat AS stopped FROM c
