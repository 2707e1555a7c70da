"""Data quality checks for missing values, mismatches and issues that cleaning would mask."""
