"""Data quality checks for raw input files and event tables."""
