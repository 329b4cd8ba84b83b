"""Jobs that read or write LAS files."""
