"""Fuzzy join of ASCII strings at Levenshtein distance 1 (one insertion, deletion or substitution).

A single edit cannot change both the prefix and the suffix of a string. Each reference string is
therefore indexed by these two affixes, each up to half its length. A query string probes the
affixes that a reference string one character shorter, equally long, or one character longer would
have. An equi-join on these blocking keys finds every match.

A hot affix, shared by many reference strings, would pair each of them with every query that probes
it. For such an affix, the rest of the string is split into short segments, and each is masked in
turn to produce a signature. Strings with the same signature differ in only a few characters, so
candidate sets stay small even among millions of similar strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    levenshtein,
    lit,
    octet_length,
    sequence,
    substring,
    when,
)

from cinetally.operators.joins import lookup_join
from cinetally.sources.scratch import checkpoint

# An affix shared by more reference strings than this is hot. Bounds comparisons for other affixes.
_MAX_SHARERS = 64
_SEGMENT_LENGTH = 3
# Very long strings get longer segments rather than more of them, which keeps their cost linear.
_MAX_SEGMENTS = 64


def one_edit_join(
    queries: DataFrame,
    text: str,
    reference: DataFrame,
    reference_text: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on the ``on`` columns and whose strings are exactly one edit apart.

    Strings on each side should be unique per value of ``on``, and ``reference`` is scanned twice.
    The result can contain duplicate pairs.
    """
    hot_affixes = checkpoint(
        _explode_affixes(reference, reference_text, [0], on)
        .groupBy("_end")
        .agg(count("*").alias("_sharers"))
        .filter(col("_sharers") > _MAX_SHARERS)
    )

    def with_signatures(
        df: DataFrame, column: str, length_deltas: list[int]
    ) -> DataFrame:
        affixes = _explode_affixes(df, column, length_deltas, on)
        flagged = lookup_join(affixes, hot_affixes, ["_end"], "_sharers", "left")
        return _explode_signatures(flagged, column, length_deltas).select(
            *df.columns, "_signature"
        )

    return (
        with_signatures(queries, text, [-1, 0, 1])
        .join(with_signatures(reference, reference_text, [0]), ["_signature", *on])
        .filter(levenshtein(text, reference_text, threshold=1) == 1)
        .drop("_signature")
    )


def _explode_affixes(
    df: DataFrame, text: str, length_deltas: list[int], on: Sequence[str]
) -> DataFrame:
    """Emit one row per prefix and suffix, sized for the string length plus each length delta."""
    # Slicing bytes is much faster than counting characters.
    text_bytes = col(text).cast("binary")
    width = col("_width")
    is_prefix = col("_is_head")
    widths = array(
        *[_affix_length(octet_length(text) + delta) for delta in length_deltas]
    )
    affix = substring(text_bytes, when(is_prefix, 1).otherwise(-width), width)
    return (
        df.withColumn("_width", explode(array_distinct(widths)))
        .filter(width.isNotNull())
        .withColumn("_is_head", explode(lit([True, False])))
        .withColumn("_end", F.hash(*on, is_prefix, affix))
    )


def _explode_signatures(
    affixes: DataFrame, text: str, length_deltas: list[int]
) -> DataFrame:
    """Emit one row per signature: the affix hash or, for a hot affix, one per masked segment.

    A suffix masks the segments that overlap the prefix; a prefix masks those that extend past it.
    """
    text_bytes = col(text).cast("binary")
    length = col("_length")
    offset = col("_start")
    width = col("_width")
    is_hot = col("_sharers").isNotNull()
    segment_len = greatest(
        lit(_SEGMENT_LENGTH), ceil(length / _MAX_SEGMENTS).cast("int")
    )
    lengths = array(*[octet_length(text) + delta for delta in length_deltas])
    trailing_len = greatest(length - offset - segment_len, lit(0))
    should_mask = when(col("_is_head"), offset + segment_len > width).otherwise(
        offset < width
    )
    masked_hash = F.hash(
        length,
        substring(text_bytes, 1, offset),
        substring(text_bytes, -trailing_len, trailing_len),
    )
    return (
        affixes.withColumn("_length", explode_outer(when(is_hot, lengths)))
        .filter(~is_hot | (_affix_length(length) == width))
        .withColumn("_start", explode_outer(sequence(lit(0), length - 1, segment_len)))
        .filter(~is_hot | should_mask)
        .withColumn("_signature", when(is_hot, masked_hash).otherwise(col("_end")))
    )


def _affix_length(length: Column) -> Column:
    """Return the affix length for a reference string of ``length``, or null if it is empty.

    Half the length is rounded down to an even number, so that adjacent lengths usually agree.
    """
    return when(length > 0, floor(length / 4).cast("int") * 2)
