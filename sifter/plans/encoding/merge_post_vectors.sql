SELECT post_id, vector, computed_at
FROM post_vectors
WHERE vector IS NOT NULL AND len(vector) = 32
  AND list_bool_and(list_transform(vector, lambda x: NOT isnan(x) AND NOT isinf(x)))
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY computed_at DESC) = 1
