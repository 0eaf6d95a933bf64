"""Forecast placement impressions on Spark: datasets, feature encodings, models and reports."""

__version__ = "0.1.0"
