"""Whole jobs: each reads the stored tables, runs on Spark and returns a DataFrame."""
