SELECT split, post_id, len(regexp_extract_all(text, '[^\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F}\x{85}\x{2028}\x{2029}\p{Zs}]+'))::INT AS n_words
FROM {{ingest_posts}}
