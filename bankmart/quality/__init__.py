"""Data quality checks for extracts and warehouse tables."""
