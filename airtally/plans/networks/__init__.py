"""Artist and station networks."""
