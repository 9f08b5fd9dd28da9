"""Operators on DataFrames: statistics, splits, training, metrics and graph algorithms."""
