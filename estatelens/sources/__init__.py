"""Readers and writers: landed tables, CSV files, the Parquet warehouse, JDBC."""
