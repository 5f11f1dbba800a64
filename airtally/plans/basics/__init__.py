"""Jobs that each run a single operation over a full table."""
