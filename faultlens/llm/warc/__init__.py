"""A Spark data source and page archiving utilities for web archives (WARC, ISO 28500)."""
