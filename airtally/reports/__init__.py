"""Batch reports: DataFrame transformations that do not modify stored data."""
