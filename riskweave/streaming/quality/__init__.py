"""Data quality jobs that keep malformed and duplicate records from reaching consumers."""
