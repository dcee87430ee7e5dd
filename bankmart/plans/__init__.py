"""ETL jobs that load extracts into warehouse tables and keep those tables up to date."""
