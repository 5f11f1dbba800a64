"""Consumers of the message log, and reports on its health."""
