SELECT s.run, d.post_id, d.text, d.label, d.lang, d.thread_id, d.posted_at, s.predicted
FROM {{ingest_posts}} d JOIN {{_scored_probs}} s ON d.post_id = s.post_id AND s.split = 'dev'
WHERE d.split = 'dev'
