SELECT run, post_id, split, predicted FROM {{_scored_probs}}
