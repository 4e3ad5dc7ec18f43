"""Parse and validate catalog lines such as ``2,"Harbor, The (1995)",Comedy|Drama``.

The format resembles CSV, but a CSV reader parses it incorrectly: a quote may open in the middle
of a field, quotes remain part of the field, and nothing is trimmed or escaped.

Each line is a header, a well-formed movie record or malformed. A movie record has a 64-bit integer
id, an even number of quotes and non-empty content after its second field. The patterns avoid
backtracking, so matching is linear in the length of the line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    when,
)

# File format constants.
HEADER_PREFIX = "movieId,"
HEADER_LINE = "movieId,title,genres"
QUOTE = '"'

# An atomic group is equivalent to a possessive quantifier here, but runs faster on the JVM.
_FIELD_PATTERN = r'(?>[^",]*)(?:"[^"]*"[^",]*)*+'
_BALANCED_QUOTES_PATTERN = r'(?>[^"]*)(?:"[^"]*"[^"]*)*+'
_INTEGER_PATTERN = r"[+-]?\d++"
_MOVIE_LINE_PATTERN = (
    rf"\A{_INTEGER_PATTERN},{_FIELD_PATTERN},++(?!\z){_BALANCED_QUOTES_PATTERN}\z"
)


def is_header(line: Column, prefix: str = HEADER_PREFIX) -> Column:
    """Check whether the line is a header. Concatenated exports can have headers on any line."""
    return line.startswith(prefix)


def extract_id_field(line: Column) -> Column:
    """Return the text before the first comma. Quoting is ignored, as valid ids have no quotes."""
    return substring_index(line, ",", 1)


def parse_movie_id(line: Column) -> Column:
    """Parse the movie id of a well-formed line as a bigint, so that ``+01`` equals ``1``."""
    return extract_id_field(line).try_cast("bigint")


def extract_field(line: Column, position: int) -> Column:
    """Extract the raw field at the 1-based ``position``. The line must have that many fields.

    Most lines contain no quotes and take a fast path that avoids the regex.
    """
    prefix_pattern = f"{_FIELD_PATTERN}," * (position - 1)
    regex_field = regexp_extract(line, rf"\A{prefix_pattern}({_FIELD_PATTERN})", 1)
    split_field = substring_index(substring_index(line, ",", position), ",", -1)
    return when(line.contains(QUOTE), regex_field).otherwise(split_field)


def has_text_after(line: Column, position: int) -> Column:
    """Check whether any field after the 1-based ``position`` is non-empty."""
    prefix_pattern = f"{_FIELD_PATTERN}," * position
    return line.rlike(rf"\A{prefix_pattern},*+[^,]")


def field_count(line: Column) -> Column:
    """Count the fields in a well-formed line, excluding trailing empty fields."""
    separators = regexp_replace(rtrim(line, lit(",")), r'"[^"]*+"|[^",]++', "")
    return length(separators).cast("bigint") + 1


def is_movie(line: Column) -> Column:
    """Check whether the line is a well-formed movie record. Never returns null."""
    return line.rlike(_MOVIE_LINE_PATTERN) & parse_movie_id(line).isNotNull()


def is_malformed(line: Column) -> Column:
    """Check whether the line is neither a movie record nor a header. Never returns null."""
    return line.isNull() | ~(is_header(line) | is_movie(line))


def classify_line(line: Column) -> Column:
    """Classify the line as ``accepted``, ``header`` or ``malformed``."""
    return (
        when(is_movie(line), "accepted")
        .when(is_header(line), "header")
        .otherwise("malformed")
    )


def malformed_reason(line: Column) -> Column:
    """Return the reason code for the first validation check that a malformed line fails."""
    return (
        when(line.isNull(), "null_line")
        .when(line == "", "blank_line")
        .when(~line.rlike(rf"\A{_BALANCED_QUOTES_PATTERN}\z"), "odd_quotes")
        .when(~has_text_after(line, 2), "missing_fields")
        .when(~line.rlike(rf"\A{_INTEGER_PATTERN},"), "bad_id")
        .otherwise("id_overflow")
    )


def to_csv_field(text: Column) -> Column:
    """Format ``text`` as a CSV field, replacing line breaks with spaces and quoting if needed."""
    single_line = regexp_replace(text, r"[\r\n]", " ")
    escaped = replace(single_line, lit(QUOTE), lit(QUOTE * 2))
    needs_quotes = text.contains(",") | text.contains(QUOTE)
    return when(needs_quotes, concat(lit(QUOTE), escaped, lit(QUOTE))).otherwise(
        single_line
    )
