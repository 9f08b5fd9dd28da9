"""Structured Streaming versions of the jobs, exactly once across restarts."""
