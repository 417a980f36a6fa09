SELECT run, post_id, predicted FROM {{_scored_probs}} WHERE split = 'test'
