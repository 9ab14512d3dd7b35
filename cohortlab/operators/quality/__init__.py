"""Data quality checks that validate the inputs to channel metrics and identify rows to fix."""
