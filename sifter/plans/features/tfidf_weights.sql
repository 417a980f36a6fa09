WITH raw AS (
    SELECT c.split, c.post_id, v.idx, (1 + ln(c.tf)) * v.idf AS raw
    FROM {{ngram_counts}} c JOIN {{idf}} v USING (term)
)
SELECT split, post_id, idx, raw / sqrt(sum(raw * raw) OVER (PARTITION BY split, post_id)) AS weight
FROM raw
