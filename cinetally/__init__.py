"""Reporting, data quality audits and maintenance for movie catalogs on Apache Spark."""

from cinetally.jobs.reports import run_all_reports, run_report
from cinetally.operators.counts import (
    genre_counts,
    report_counts,
    word_counts,
    year_counts,
)
from cinetally.operators.ingest import parse_catalog
from cinetally.sources.reports import read_counts, write_counts
from cinetally.sources.text import read_lines

__all__ = [
    "genre_counts",
    "parse_catalog",
    "read_counts",
    "read_lines",
    "report_counts",
    "run_all_reports",
    "run_report",
    "word_counts",
    "write_counts",
    "year_counts",
]
