SELECT * FROM scored_rows
QUALIFY row_number() OVER (PARTITION BY run, post_id ORDER BY split) = 1
