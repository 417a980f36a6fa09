SELECT * FROM {{_scored_probs}} WHERE split = 'dev' AND label IN (0, 1)
