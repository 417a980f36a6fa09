WITH d AS (SELECT * FROM {{word_counts}} JOIN {{ingest_posts}} USING (split, post_id))
SELECT 'n_train' AS measure, count(*) FILTER (WHERE split = 'train') AS value FROM d
UNION ALL SELECT 'n_dev', count(*) FILTER (WHERE split = 'dev') FROM d
UNION ALL SELECT 'n_union', count(*) FILTER (WHERE split IN ('train', 'dev')) FROM d
UNION ALL SELECT 'n_test', count(*) FILTER (WHERE split = 'test') FROM d
UNION ALL SELECT 'max_words_train', coalesce(max(n_words) FILTER (WHERE split = 'train'), 0) FROM d
UNION ALL SELECT 'positives_train', count(*) FILTER (WHERE split = 'train' AND label = 1) FROM d
UNION ALL SELECT 'positives_dev', count(*) FILTER (WHERE split = 'dev' AND label = 1) FROM d
