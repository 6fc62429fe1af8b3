"""Data quality checks for input files, their values and the stored tables."""
