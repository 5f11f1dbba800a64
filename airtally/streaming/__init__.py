"""Structured Streaming jobs.

A job is a function that returns a `Stream`. `Stream.start` runs it indefinitely;
`run_available_now` processes the available input and stops, which suits scheduled runs. Both resume
from the stream's checkpoint.
"""
