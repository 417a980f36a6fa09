SELECT DISTINCT split, shard, line_no, post_id, label
FROM {{_line_reasons}}
WHERE reason = 'bad_label'
