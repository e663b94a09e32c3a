"""End-to-end jobs: each runs all pipeline stages on its input and commits its tables to an output folder."""
