"""Preparation of training text: extraction, filtering, deduplication, mixing and packing."""
