"""Backfill jobs for legacy delimited files from earlier collection runs."""
