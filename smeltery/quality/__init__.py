"""Data quality checks, profiles and audits for the warehouse tables."""
