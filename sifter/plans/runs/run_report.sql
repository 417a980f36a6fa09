WITH r AS (SELECT * FROM {{load_run_configs}}),
b AS (SELECT * FROM {{best_epoch}}),
p AS (SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.run = r.run AND b.phase = 'train') THEN 'train' ELSE 'final' END AS phase FROM r)
SELECT p.run, p.kind, p.learning_rate, p.batch_size, p.epochs, p.patience, p.phase,
       b.best_epoch, b.best_val_loss, b.stop_epoch
FROM p LEFT JOIN b USING (run, phase)
