"""Data quality checks for the tidy table and the files that hospitals publish."""
