WITH p AS (
    SELECT thread_id, post_id, posted_at, coalesce(bool_or(label = 1), false) AS toxic
    FROM posts WHERE thread_id IS NOT NULL AND received_at <= posted_at + INTERVAL 7 DAY
    GROUP BY thread_id, post_id, posted_at
),
s AS (
    SELECT *, CASE WHEN posted_at <= lag(posted_at) OVER w + INTERVAL 1 HOUR THEN 0 ELSE 1 END AS new
    FROM p WINDOW w AS (PARTITION BY thread_id ORDER BY posted_at, post_id)
),
t AS (SELECT *, sum(new) OVER (PARTITION BY thread_id ORDER BY posted_at, post_id) AS session FROM s)
SELECT thread_id, min(posted_at) AS started_at, max(posted_at) AS ended_at,
       count(*) AS n_posts, count(*) FILTER (WHERE toxic) AS n_toxic
FROM t GROUP BY thread_id, session
