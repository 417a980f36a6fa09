WITH e AS (SELECT run, p1, label FROM {{_dev_eval}}),
levels AS (SELECT run, p1, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS n FROM e GROUP BY run, p1),
tried AS (
    SELECT run, p1, sum(pos) OVER down AS tp, sum(n) OVER down AS flagged, sum(pos) OVER (PARTITION BY run) AS positives
    FROM levels WINDOW down AS (PARTITION BY run ORDER BY p1 DESC)
),
best AS (
    SELECT run, p1 AS threshold, 2 * tp / (flagged + positives) AS dev_f1 FROM tried WHERE positives > 0
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY 2 * tp / (flagged + positives) DESC, p1 DESC) = 1
)
SELECT s.run, s.post_id, coalesce(b.threshold, 0.5) AS threshold, b.dev_f1, s.p1,
       (s.p1 >= coalesce(b.threshold, 0.5))::INT AS predicted
FROM {{_scored_probs}} s LEFT JOIN best b USING (run) WHERE s.split = 'test'
