"""Read-only data sources: event files, tables in a data folder, and ordered replays."""
