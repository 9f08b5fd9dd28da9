"""Preparing text corpora for language-model training: filters, duplicates, scoring, tokens."""
