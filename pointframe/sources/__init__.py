"""Readers and writers for LAS files, NumPy arrays and Parquet tables."""
