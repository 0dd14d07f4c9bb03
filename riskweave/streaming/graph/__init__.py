"""Jobs that maintain the tables for the risk-by-birth-year graph."""
