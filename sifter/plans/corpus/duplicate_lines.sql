SELECT split, shard, line_no, count(*) AS copies,
       count(DISTINCT (post_id, text, label, lang, thread_id, posted_at, received_at)) = 1 AS identical
FROM posts
GROUP BY split, shard, line_no
HAVING count(*) > 1
