"""Readers and writers for tables, CSV deliveries, console exports and databases."""
