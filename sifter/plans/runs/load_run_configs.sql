WITH latest AS (
    SELECT * FROM run_configs
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC) = 1
), j AS (
    SELECT regexp_replace(file_name, '\.json$', '') AS run, modified_at,
           CASE WHEN json_valid(body) THEN body::JSON END AS j
    FROM latest
), typed AS (
    SELECT *,
        json_type(j) = 'OBJECT'
        AND list_bool_and(list_transform(['train_data', 'val_data', 'test_data', 'bert_model', 'model_save_dir', 'output_dir', 'name'],
            lambda k: coalesce(json_type(j, '$.' || k), 'NULL') IN ('NULL', 'VARCHAR')))
        AND list_bool_and(list_transform(['max_features', 'min_df', 'num_classes', 'batch_size', 'epochs', 'patience', 'final_epochs', 'final_patience', 'max_length'],
            lambda k: coalesce(json_type(j, '$.' || k), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')))
        AND list_bool_and(list_transform(['dropout', 'learning_rate', 'weight_decay', 'lr_bert', 'lr_classifier', 'learning_rate_bert', 'learning_rate_classifier'],
            lambda k: coalesce(json_type(j, '$.' || k), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')))
        AND list_bool_and(list_transform(['simple', 'train_and_val', 'save_predictions', 'freeze_bert'],
            lambda k: coalesce(json_type(j, '$.' || k), 'NULL') IN ('NULL', 'BOOLEAN')))
        AND list_bool_and(list_transform(['ngram_range', 'hidden_dims'],
            lambda k: coalesce(json_type(j, '$.' || k), 'NULL') = 'NULL'
                OR (json_type(j, '$.' || k) = 'ARRAY'
                    AND coalesce(list_bool_and(list_transform(json_extract(j, '$.' || k)::JSON[], lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))), true))))
        AND (coalesce(json_type(j, '$.unfreeze_layers'), 'NULL') = 'NULL'
             OR (json_type(j, '$.unfreeze_layers') = 'ARRAY'
                 AND coalesce(list_bool_and(list_transform((j->'unfreeze_layers')::JSON[], lambda x: json_type(x) = 'VARCHAR')), true)))
        AS ok
    FROM j
), v AS (SELECT * FROM typed WHERE ok)
SELECT run,
       CASE WHEN j->>'bert_model' IS NOT NULL THEN 'encoder' ELSE 'tfidf' END AS kind,
       modified_at,
       j->>'train_data' AS train_data, j->>'val_data' AS val_data, j->>'test_data' AS test_data,
       coalesce((j->>'max_features')::INT, 10000) AS max_features,
       coalesce((j->>'min_df')::INT, 5) AS min_df,
       CASE WHEN json_type(j, '$.ngram_range') = 'ARRAY' THEN (j->>'$.ngram_range[0]')::INT ELSE 1 END AS ngram_lo,
       CASE WHEN json_type(j, '$.ngram_range') = 'ARRAY' THEN (j->>'$.ngram_range[1]')::INT ELSE 2 END AS ngram_hi,
       coalesce(CASE WHEN json_type(j, '$.hidden_dims') = 'ARRAY' THEN (j->'hidden_dims')::INT[] END, [512]) AS hidden_dims,
       coalesce((j->>'dropout')::DOUBLE, 0.2) AS dropout,
       coalesce((j->>'simple')::BOOLEAN, false) AS simple,
       coalesce((j->>'batch_size')::INT, 32) AS batch_size,
       coalesce((j->>'learning_rate')::DOUBLE, 0.001) AS learning_rate,
       coalesce((j->>'weight_decay')::DOUBLE, 0.01) AS weight_decay,
       coalesce((j->>'epochs')::INT, 50) AS epochs,
       coalesce((j->>'patience')::INT, 5) AS patience,
       coalesce((j->>'train_and_val')::BOOLEAN, false) AS train_and_val,
       coalesce((j->>'final_epochs')::INT, 10) AS final_epochs,
       coalesce((j->>'final_patience')::INT, 3) AS final_patience,
       coalesce((j->>'max_length')::INT, 512) AS max_length,
       coalesce((j->>'save_predictions')::BOOLEAN, false) AS save_predictions,
       coalesce((j->>'lr_bert')::DOUBLE, (j->>'learning_rate_bert')::DOUBLE, 2e-5) AS lr_bert,
       coalesce((j->>'lr_classifier')::DOUBLE, (j->>'learning_rate_classifier')::DOUBLE, 0.001) AS lr_classifier
FROM v
