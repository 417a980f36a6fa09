SELECT split, post_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS tokens
FROM {{ingest_posts}}
