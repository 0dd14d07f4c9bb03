"""Job storage: sinks, Parquet tables that persist across restarts, and scratch directories."""
