SELECT post_id, regexp_replace(text, '[\t\r\n]+', ' ', 'g') AS text, label, split
FROM {{union_train_dev}}
