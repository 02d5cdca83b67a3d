"""Sinks for tables, ordered CSV files and the text report, each published atomically."""
