"""Readers, cleaners and writers of the raw input tables."""
