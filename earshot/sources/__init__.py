"""Data I/O: explicit schemas, Parquet sinks, saved models and versioned tables."""
