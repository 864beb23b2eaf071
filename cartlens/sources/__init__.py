"""Reading and writing tables: schemas, Parquet and CSV folders, export archives and shared storage."""
