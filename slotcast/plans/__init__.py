"""Batch jobs. Each takes a SparkSession and the extracts directory, and returns its result."""
