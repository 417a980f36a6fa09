SELECT run, post_id, label, p1, predicted FROM {{_scored_probs}} WHERE split = 'dev'
