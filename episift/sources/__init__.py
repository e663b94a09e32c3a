"""Data I/O: declared schemas, CSV ingestion and export, published tables and scratch space."""
