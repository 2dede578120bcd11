"""End-to-end jobs: each takes input DataFrames and returns a result DataFrame."""
