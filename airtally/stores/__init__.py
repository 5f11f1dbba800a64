"""Storage backends that jobs read and write: topics, keyed tables and document indexes.

Each has a service-backed implementation, which requires that service's Spark connector, and a
file-based implementation with no extra dependencies.
"""
