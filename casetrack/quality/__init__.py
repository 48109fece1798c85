"""Data quality checks for the source data and the layers built from it."""
