"""Data sinks: Parquet tables, key-based writes to them, and relational databases."""
