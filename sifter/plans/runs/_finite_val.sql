-- Resolved epochs with v = val_loss when finite, else NULL.
SELECT *, CASE WHEN val_loss IS NULL OR isnan(val_loss) OR isinf(val_loss) THEN NULL ELSE val_loss END AS v
FROM {{ingest_train_log}}
