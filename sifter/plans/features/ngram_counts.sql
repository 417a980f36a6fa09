WITH d AS (SELECT split, post_id, tokens AS t FROM {{doc_tokens}}),
g AS (
    SELECT split, post_id, unnest(t) AS term FROM d
    UNION ALL
    SELECT split, post_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))
    FROM d WHERE len(t) >= 2
)
SELECT split, post_id, term, count(*) AS tf FROM g GROUP BY split, post_id, term
