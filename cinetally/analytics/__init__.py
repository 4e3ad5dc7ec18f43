"""Catalog and export analytics. Each takes DataFrames and returns one without writing output."""
