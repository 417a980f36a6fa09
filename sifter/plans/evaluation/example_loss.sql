SELECT run, post_id, split, label,
       list_max(logits) + ln(list_sum(list_transform(logits, lambda y: exp(y - list_max(logits)))))
           - logits[label + 1] AS loss
FROM {{_scored_once}} WHERE label IN (0, 1)
