SELECT (row_number() OVER (ORDER BY shard, line_no))::INT AS pos, post_id, text, label
FROM (SELECT * FROM {{ingest_posts}} WHERE split = 'train' ORDER BY shard, line_no LIMIT 5)
