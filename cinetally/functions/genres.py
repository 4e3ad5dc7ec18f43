"""Parse and format pipe-delimited genre lists such as ``Comedy|Drama``."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    lit,
    lower,
    rtrim,
    sort_array,
    split,
    transform,
    when,
)

# File format constants. The placeholder is counted like any other genre.
GENRE_SEPARATOR = "|"
NO_GENRES = "(no genres listed)"


def genre_list(text: Column) -> Column:
    """Split a genre field into an array of raw values, dropping trailing empty elements.

    A field with only separators returns an empty array; an empty field returns one empty string.
    """
    trimmed = rtrim(text, lit(GENRE_SEPARATOR))
    only_separators = text.startswith(GENRE_SEPARATOR) & (trimmed == "")
    return when(only_separators, array()).otherwise(
        split(trimmed, re.escape(GENRE_SEPARATOR))
    )


def join_genres(genres: Column) -> Column:
    """Join the non-null genres with the separator. Returns null for a null array."""
    return array_join(genres, GENRE_SEPARATOR)


def genre_set(genres: Column) -> Column:
    """Lowercase, deduplicate and sort genres without trimming. Null becomes an empty array."""
    lowercased = transform(array_compact(genres), lambda genre: lower(genre))
    return coalesce(sort_array(array_distinct(lowercased)), array())
