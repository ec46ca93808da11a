"""I/O for input tables, Parquet outputs, snapshots and scratch storage."""
