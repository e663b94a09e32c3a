"""Duplicate detection, quality scoring and code analysis for hospital episode records, on Spark."""

__version__ = "0.1.0"
