WITH s AS (SELECT DISTINCT ngram_lo, ngram_hi, min_df, max_features, train_and_val
           FROM {{load_run_configs}} WHERE kind = 'tfidf'),
d AS (SELECT split, post_id, tokens AS t FROM {{doc_tokens}} WHERE split IN ('train', 'dev')),
dn AS (SELECT split, post_id, t, unnest(range(1, (SELECT max(ngram_hi) FROM s) + 1)) AS n FROM d),
g AS (SELECT split, post_id, n,
             unnest(list_transform(range(1, len(t) - n + 2), lambda i: array_to_string(t[i:i + n - 1], ' '))) AS term
      FROM dn WHERE len(t) >= n),
fs AS (SELECT unnest([false, true]) AS tv),
ts AS (SELECT tv, n, term, count(DISTINCT (split, post_id)) AS df, count(*) AS cf
       FROM g JOIN fs ON g.split = 'train' OR (fs.tv AND g.split = 'dev') GROUP BY tv, n, term),
c AS (SELECT s.*, ts.term, ts.df, ts.cf FROM s JOIN ts
      ON ts.tv = s.train_and_val AND ts.n BETWEEN s.ngram_lo AND s.ngram_hi WHERE ts.df >= s.min_df),
k AS (SELECT * FROM c QUALIFY row_number() OVER (
          PARTITION BY ngram_lo, ngram_hi, min_df, max_features, train_and_val ORDER BY cf DESC, term) <= max_features)
SELECT ngram_lo, ngram_hi, min_df, max_features, train_and_val, term,
       (row_number() OVER (PARTITION BY ngram_lo, ngram_hi, min_df, max_features, train_and_val ORDER BY term) - 1)::INT AS idx,
       df, cf
FROM k
