"""Parse price file records into a tidy table with one row per price."""
