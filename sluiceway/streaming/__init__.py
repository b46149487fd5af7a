"""Triggered streams for file ingestion and incremental table updates, safe to stop and rerun."""
