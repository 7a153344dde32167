"""Result sinks: the Parquet history, batch-versioned tables and SQL tables."""
