SELECT split, post_id, (r // 32)::BIGINT AS batch_id, (r % 32)::INT AS pos
FROM (SELECT split, post_id, row_number() OVER (PARTITION BY split ORDER BY shard, line_no) - 1 AS r
      FROM {{ingest_posts}})
