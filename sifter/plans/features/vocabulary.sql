WITH kept AS (SELECT * FROM {{term_stats}} WHERE df >= 5 ORDER BY cf DESC, term ASC LIMIT 10000)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS idx, df, cf FROM kept
