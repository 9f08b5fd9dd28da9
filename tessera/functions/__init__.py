"""Column expressions shared by the parsers and operators."""
