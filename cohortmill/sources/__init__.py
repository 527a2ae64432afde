"""Storage I/O for text files, Parquet tables and status logs."""
