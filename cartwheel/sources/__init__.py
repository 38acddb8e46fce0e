"""Table readers, raw-extract typing and exports."""
