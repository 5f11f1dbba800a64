"""Machine learning jobs on airplay data."""
