"""Explicit schemas of the input tables; nothing is inferred."""

from pyspark.sql import types as T

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("thread_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

RUN_CONFIGS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

TRAIN_LOG = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("phase", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

SCORED_ROWS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
])

POST_VECTORS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("computed_at", T.TimestampType()),
])

WORDPIECES = T.StructType([
    T.StructField("piece", T.StringType()),
    T.StructField("piece_id", T.IntegerType()),
])

PIECE_VECTORS = T.StructType([
    T.StructField("piece_id", T.LongType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

ENCODER_WEIGHTS = T.StructType([
    T.StructField("weight_id", T.LongType()),
    T.StructField("tensor", T.StringType()),
    T.StructField("row", T.LongType()),
    T.StructField("weights", T.ArrayType(T.FloatType())),
])

TABLES = {
    "posts": POSTS,
    "run_configs": RUN_CONFIGS,
    "train_log": TRAIN_LOG,
    "scored_rows": SCORED_ROWS,
    "post_vectors": POST_VECTORS,
    "wordpieces": WORDPIECES,
    "piece_vectors": PIECE_VECTORS,
    "encoder_weights": ENCODER_WEIGHTS,
}
