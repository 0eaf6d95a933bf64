"""Transformations from DataFrames to DataFrames that know nothing about where their input is stored."""
