SELECT run, post_id, split, probs, p1 FROM {{_scored_probs}}
