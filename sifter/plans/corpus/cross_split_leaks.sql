SELECT t.post_id, o.split AS other_split, t.text = o.text AS same_text
FROM {{ingest_posts}} t JOIN {{ingest_posts}} o
  ON t.post_id = o.post_id AND t.split = 'train' AND o.split IN ('dev', 'test')
