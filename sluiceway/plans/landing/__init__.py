"""Landing zone, ingestion and data quality checks for the utility's source files."""
