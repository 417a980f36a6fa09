"""sifter: a Spark engine for labelled-text classification workloads.

It cleans raw post files, builds word n-gram TF-IDF and WordPiece features
as DataFrame operations, shapes mini-batches, trains linear and ReLU heads
on Spark, scores posts in bulk and reports evaluation metrics and
training-log analytics, in batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
