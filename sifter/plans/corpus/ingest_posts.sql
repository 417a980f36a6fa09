-- One clean document per (split, post_id): good lines only, smallest (shard, line_no) wins.
SELECT split, post_id, shard, line_no, text,
       CASE WHEN split IN ('train', 'dev') THEN label END AS label,
       lang, thread_id, posted_at, received_at
FROM {{_line_reasons}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY split, post_id ORDER BY shard, line_no) = 1
