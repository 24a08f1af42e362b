"""Readers and writers: Parquet inputs, CSV files, SQL scripts and the tables that jobs maintain."""
