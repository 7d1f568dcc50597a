"""Preparation of language-model training text: extraction, filtering, deduplication and packing."""
