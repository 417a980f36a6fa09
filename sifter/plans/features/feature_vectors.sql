WITH w AS (
    SELECT split, post_id, list(idx ORDER BY idx) AS indices, list(weight ORDER BY idx) AS "values"
    FROM {{tfidf_weights}} GROUP BY split, post_id
), size AS (SELECT count(*)::INT AS size FROM {{vocabulary}})
SELECT d.split, d.post_id, d.label, size.size,
       coalesce(w.indices, []::INT[]) AS indices, coalesce(w."values", []::DOUBLE[]) AS "values"
FROM {{ingest_posts}} d CROSS JOIN size LEFT JOIN w USING (split, post_id)
