SELECT DISTINCT split, shard, line_no, post_id,
       CASE WHEN text IS NULL THEN 'null' WHEN length(text) = 0 THEN 'empty' ELSE 'blank' END AS reason
FROM posts
WHERE text IS NULL OR regexp_full_match(text, '[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F}\x{85}\x{2028}\x{2029}\p{Zs}]*')
