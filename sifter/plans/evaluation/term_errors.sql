WITH d AS (
    SELECT p.run, p.label, p.predicted, unnest(list_distinct(t.tokens)) AS term
    FROM {{predictions_full}} p JOIN {{doc_tokens}} t ON t.post_id = p.post_id AND t.split = 'dev'
)
SELECT run, term,
       count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
       count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
       count(*) FILTER (WHERE label <> predicted) / count(*) AS error_rate
FROM d GROUP BY run, term
