"""Books in plain text, one row per line."""
