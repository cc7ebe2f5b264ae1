"""Readers and writers for Parquet tables, CSV directories, the catalog, scratch space and published results."""
