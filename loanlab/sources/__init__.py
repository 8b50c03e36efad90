"""Readers and writers for delivered files, Parquet tables, stored results and databases."""
