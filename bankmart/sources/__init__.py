"""Data sources and sinks: CSV files, staged extracts, stored tables and databases."""
