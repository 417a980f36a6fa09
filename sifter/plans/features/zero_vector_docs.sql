SELECT d.split, d.post_id, len(d.tokens)::INT AS n_tokens
FROM {{doc_tokens}} d
WHERE NOT EXISTS (SELECT 1 FROM {{tfidf_weights}} w WHERE w.split = d.split AND w.post_id = d.post_id)
