"""Distributed operators: TF-IDF, WordPiece, batching, metrics, heads."""
