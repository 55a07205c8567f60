"""Data quality checks for invalid, missing, stale or silently skipped data in feeds and tables."""
