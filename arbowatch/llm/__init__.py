"""Preparation of text for language-model training: deduplication, screening, packing."""
