"""Data I/O: explicit schemas, delimited text, Parquet and incremental tables."""
