"""Ingestion, validation and reporting of a water utility's billing and spend data on Spark."""
