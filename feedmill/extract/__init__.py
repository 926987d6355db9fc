"""Read-only parsers that convert captured responses into typed rows."""
