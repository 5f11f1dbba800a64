"""Reports on the quality and timeliness of events."""
