"""Data quality checks for the registry and pipeline outputs."""
