SELECT * FROM {{ingest_posts}}
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY list_position(['train', 'dev', 'test'], split)) = 1
