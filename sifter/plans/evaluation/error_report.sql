WITH r AS (SELECT run, lang, posted_at::DATE AS day, label, predicted FROM {{predictions_full}}),
c AS (
    SELECT run, lang, day, grouping(lang, day) AS left_out, count(*) AS n,
           count(*) FILTER (WHERE predicted = 1 AND label = 1) AS tp,
           count(*) FILTER (WHERE predicted = 1 AND label = 0) AS fp,
           count(*) FILTER (WHERE predicted = 0 AND label = 1) AS fn
    FROM r GROUP BY GROUPING SETS ((run), (run, lang), (run, day), (run, lang, day))
)
SELECT run, ['lang_day', 'lang', 'day', 'all'][left_out + 1] AS level, lang, day, n, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
