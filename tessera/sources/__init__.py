"""Readers and parsers of the raw exports, and the saved-model registry."""
