"""End-to-end and producer-side jobs for the play count application."""
