"""Batch jobs that repair, extend or rebuild stored data. All jobs are safe to rerun."""
