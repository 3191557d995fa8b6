"""Warehouse ingestion: CSV batches, data quality checks and order updates."""
