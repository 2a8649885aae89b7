"""Data sources and sinks: Parquet tables, ZIP archives, report files and databases."""
