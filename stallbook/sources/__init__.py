"""Data sources: CSV files in the landing directory and snapshots of a full installation."""
