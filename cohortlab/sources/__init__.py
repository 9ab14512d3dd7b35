"""Table I/O: explicit schemas, Parquet and CSV directories, and mutable tables."""
