-- Scored rows once, with arg max (0 on ties), softmax probabilities and p1.
SELECT *,
       (list_position(logits, list_max(logits)) - 1)::INT AS predicted,
       list_transform(logits, lambda x: exp(x - list_max(logits)) /
           list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) AS probs,
       exp(logits[2] - list_max(logits)) /
           list_sum(list_transform(logits, lambda y: exp(y - list_max(logits)))) AS p1
FROM {{_scored_once}}
