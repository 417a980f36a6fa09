SELECT run, phase, epoch, attempt, train_loss, val_loss, logged_at
FROM (SELECT DISTINCT * FROM train_log WHERE kind = 'epoch')
QUALIFY row_number() OVER (PARTITION BY run, phase, epoch ORDER BY attempt DESC, logged_at DESC) = 1
