"""DataFrame-to-DataFrame transformations that take no file paths."""
