"""Model-based data quality checks for errors that static rules cannot capture."""
