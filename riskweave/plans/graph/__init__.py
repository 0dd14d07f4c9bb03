"""Data for the graph of risk against birth year."""
