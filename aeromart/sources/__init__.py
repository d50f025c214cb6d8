"""Data sources: the monitoring service, the landing folder, CSV files and Parquet extracts."""
