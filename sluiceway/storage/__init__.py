"""Parquet table storage, organized by environment and layer, and catalog registration."""
