"""Readers of the raw log layouts, table paths and shared output folders, and Parquet sinks."""
