SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf
FROM {{ngram_counts}} WHERE split = 'train'
GROUP BY term
