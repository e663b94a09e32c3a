"""Clean maternity episodes and score them against 47 data quality checks."""
