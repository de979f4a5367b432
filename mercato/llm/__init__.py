"""Preparing text for language-model training: scoring, cleaning, deduplicating, tokenising and packing."""
