"""Record sources: Kafka brokers, Parquet directories and the raw archive."""
