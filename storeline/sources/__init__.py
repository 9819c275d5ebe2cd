"""Table sources: declared-schema scans and the typed store snapshot."""
