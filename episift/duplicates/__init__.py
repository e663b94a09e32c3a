"""Duplicate detection and deduplication strategies for episode records."""
