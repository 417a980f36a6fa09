WITH lines AS (
    SELECT split, shard, line_no, count(*) AS copies, min(reason) AS reason
    FROM {{_line_reasons}} GROUP BY split, shard, line_no
), per AS (
    SELECT split, sum(copies)::BIGINT AS lines, count(*) AS distinct_lines,
           count(*) FILTER (WHERE reason = 'no_text') AS no_text,
           count(*) FILTER (WHERE reason = 'bad_label') AS bad_label
    FROM lines GROUP BY split
), docs AS (
    SELECT split, count(*) AS documents FROM {{ingest_posts}} GROUP BY split
)
SELECT per.split, lines, distinct_lines, no_text, bad_label, coalesce(documents, 0) AS documents
FROM per LEFT JOIN docs USING (split)
