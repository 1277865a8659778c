"""Data quality checks on stored data: coverage, invalid values, gaps and inconsistencies."""
