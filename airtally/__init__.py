"""Radio airplay analytics on Spark: streaming counts, storage maintenance, reports and models."""

__version__ = "0.1.0"
