SELECT split, post_id, text, label FROM {{ingest_posts}} WHERE split IN ('train', 'dev')
