"""Data quality checks for captured responses and stored tables."""
