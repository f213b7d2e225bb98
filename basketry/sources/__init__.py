"""Data I/O: declared schemas, CSV files, Parquet directories and warehouse tables."""
