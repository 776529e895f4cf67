"""Table readers, Parquet and CSV sinks, raw landing and file-system helpers."""
