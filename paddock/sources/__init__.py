"""Sources: scanned Parquet tables, CSV files and folders, ZIP archives, and tables assembled from archive lines."""
