"""Streaming analytics: windows, alerts and leaderboards."""
