WITH n AS (SELECT count(*) AS n FROM {{ingest_posts}} WHERE split = 'train')
SELECT term, idx, ln((1 + n.n) / (1 + df)) + 1 AS idf FROM {{vocabulary}}, n
