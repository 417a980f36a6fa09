-- Raw post lines with their quarantine reason (NULL for a good line).
SELECT *,
       CASE WHEN text IS NULL OR regexp_full_match(text, '[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F}\x{85}\x{2028}\x{2029}\p{Zs}]*') THEN 'no_text'
            WHEN split IN ('train', 'dev') AND (label IS NULL OR label NOT IN (0, 1)) THEN 'bad_label'
       END AS reason
FROM posts
