"""Validation, repair and refresh of stored data."""
