WITH v AS (SELECT n_words FROM {{word_counts}} WHERE split = 'train'),
s AS (SELECT CASE WHEN min(n_words) = max(n_words) THEN min(n_words) - 0.5 ELSE min(n_words) END::DOUBLE AS lo,
             CASE WHEN min(n_words) = max(n_words) THEN max(n_words) + 0.5 ELSE max(n_words) END::DOUBLE AS hi
      FROM v),
w AS (SELECT lo, hi, (hi - lo) / 30 AS width FROM s WHERE lo IS NOT NULL),
c AS (SELECT least(floor((n_words - lo) * 30 / (hi - lo)), 29)::INT AS bin, count(*) AS n FROM v, w GROUP BY 1),
b AS (SELECT range::INT AS bin FROM range(30))
SELECT b.bin, lo + b.bin * width AS bin_lo, lo + (b.bin + 1) * width AS bin_hi, coalesce(c.n, 0) AS n
FROM b CROSS JOIN w LEFT JOIN c USING (bin)
