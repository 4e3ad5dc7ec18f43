"""Batch jobs that read, transform and write catalog data."""
