WITH l AS (
    SELECT * FROM (SELECT DISTINCT * FROM train_log WHERE kind = 'epoch')
    QUALIFY row_number() OVER (PARTITION BY run, phase, epoch, attempt ORDER BY logged_at DESC) = 1
)
SELECT a.run, a.phase, a.epoch, a.train_loss AS train_loss_1, b.train_loss AS train_loss_2,
       a.val_loss AS val_loss_1, b.val_loss AS val_loss_2
FROM l a JOIN l b ON a.run = b.run AND a.phase = b.phase AND a.epoch = b.epoch AND a.attempt = 1 AND b.attempt = 2
