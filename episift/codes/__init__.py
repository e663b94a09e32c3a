"""Frequency, co-occurrence and completeness analysis of diagnosis and operation codes."""
