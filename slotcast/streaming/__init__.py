"""Structured Streaming jobs that incrementally update tables, metrics and models as records arrive."""
