"""Readers and writers for catalog files, report files and Parquet tables."""
