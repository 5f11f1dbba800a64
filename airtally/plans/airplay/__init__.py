"""Reports on artists, songs and charts."""
