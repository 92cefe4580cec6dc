"""Data sources: Parquet tables, CSV files, directory listings and landing zones."""
