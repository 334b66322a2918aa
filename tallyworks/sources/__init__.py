"""Data sources and sinks: files, catalog tables, views and scratch storage."""
