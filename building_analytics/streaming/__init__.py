"""Structured Streaming jobs over the registry change feed and arriving CSV files."""
