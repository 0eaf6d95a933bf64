"""Models that train on and score DataFrames, with support for saving and loading."""
