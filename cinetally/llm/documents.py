"""Shared column expressions for operators on tables with ``doc_id`` and ``text`` columns."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct, translate, xxhash64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Return ``row_key``, the join key for matching results back to their source rows.

    It combines the id with a hash of the text, so rows with a null or duplicate id are still
    evaluated on their own text. Only exact duplicates share a key, and their results are identical.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` and the full ``row``, nested in a struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))
