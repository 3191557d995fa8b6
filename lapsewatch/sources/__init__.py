"""Data sources and sinks: the warehouse, CSV files and databases."""
