"""Data quality checks and reports for delivered files and stored tables."""
