WITH r AS (
    SELECT run, loss, (row_number() OVER (PARTITION BY run ORDER BY post_id) - 1) // 32 AS batch_id
    FROM {{example_loss}} WHERE split = 'dev'
), b AS (SELECT run, batch_id, avg(loss) AS m, count(*) AS n FROM r GROUP BY run, batch_id)
SELECT run, sum(n)::BIGINT AS n_rows, count(*) AS n_batches, avg(m) AS batch_mean,
       sum(m * n) / sum(n) AS example_mean
FROM b GROUP BY run
