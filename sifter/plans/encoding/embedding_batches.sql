WITH d AS (
    SELECT d.split, d.post_id, d.shard, d.line_no, d.label, v.vector
    FROM {{ingest_posts}} d JOIN {{merge_post_vectors}} v USING (post_id)
    WHERE d.split IN ('train', 'dev')
)
SELECT split, post_id, (r // 32)::BIGINT AS batch_id, (r % 32)::INT AS pos, label, vector
FROM (SELECT *, row_number() OVER (PARTITION BY split ORDER BY shard, line_no) - 1 AS r FROM d)
