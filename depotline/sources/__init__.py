"""Readers and writers: landed CSV files, Parquet tables and marts."""
