"""Extract years, names and sequel numbers from movie titles."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    create_map,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    trim,
    try_element_at,
    when,
)

from cinetally.functions.periods import UNKNOWN_YEAR
from cinetally.functions.words import words

ARTICLES = ("The", "A", "An")
# Roman numerals for sequel numbers 2 to 10.
ROMAN_NUMERALS = ("II", "III", "IV", "V", "VI", "VII", "VIII", "IX", "X")

_ARTICLE_PATTERN = "|".join(ARTICLES)
_ALIAS_SUFFIX_PATTERN = r" \(a\.k\.a\. ([^()]*+)\)\z"
_NOTE_SUFFIX_PATTERN = r" \(([^()0-9][^()]*+)\)\z"
_SEQUEL_PATTERN = rf"(?s)\A(.+?) ([2-9]|10|{'|'.join(ROMAN_NUMERALS)})(?::|\z)"


def extract_positional_year(title: Column) -> Column:
    """Extract the year string used in reports: the four characters before the last character.

    Parentheses and range are not validated, so ``Depth 20000`` returns ``2000`` and ``Old (0999)``
    returns ``999``. Non-integer values return ``0``.
    """
    digits = substring(title, -5, 4)
    normalized_year = digits.try_cast("int").cast("string")
    return when(digits.rlike(r"\A[-+\d]\d{3}\z"), normalized_year).otherwise(
        UNKNOWN_YEAR
    )


def without_year(title: Column, year: Column) -> Column:
    """Remove every occurrence of `` (year)`` from the title."""
    return replace(title, concat(lit(" ("), year, lit(")")), lit(""))


def extract_bracketed_year(title: Column) -> Column:
    """Extract the last year written as ``(1999)`` or ``(1999-``, or null if there is none."""
    digits = regexp_extract(title, r"(?s)\A.*\(((?:18|19|20)\d\d)[)-]", 1)
    return nullif(digits, lit("")).cast("int")


def title_key(title: Column) -> Column:
    """Normalize the title into a match key that ignores case, punctuation and articles.

    ``Harbor, The`` and ``THE HARBOR!`` both become ``harbor``. A title without ASCII letters or
    digits produces an empty key.
    """
    articles = [article.lower() for article in ARTICLES]
    return array_join(reduce(array_remove, articles, words(title, min_length=1)), " ")


def split_title_aliases(title: Column) -> Column:
    """Return an array of the title and, if it ends in `` (a.k.a. Other Name)``, its alias."""
    title_and_alias = array(
        regexp_replace(title, _ALIAS_SUFFIX_PATTERN, ""),
        regexp_extract(title, _ALIAS_SUFFIX_PATTERN, 1),
    )
    return when(
        title.endswith(")") & title.rlike(_ALIAS_SUFFIX_PATTERN), title_and_alias
    ).otherwise(array(title))


def alternate_title(title: Column) -> Column:
    """Extract the name in trailing parentheses, or null if it is absent or starts with a digit."""
    suffix = nullif(regexp_extract(trim(title), _NOTE_SUFFIX_PATTERN, 1), lit(""))
    return regexp_replace(suffix, r"\Aa\.k\.a\. ", "")


def display_title(title: Column) -> Column:
    """Format a title for display: drop the alternate name and move a trailing article first."""
    main_title = regexp_replace(trim(title), _NOTE_SUFFIX_PATTERN, "")
    return regexp_replace(main_title, rf"(?s)\A(.*), ({_ARTICLE_PATTERN})\z", "$2 $1")


def strip_leading_article(title: Column) -> Column:
    """Remove the leading article for sorting, so ``The Harbor`` becomes ``Harbor``."""
    return regexp_replace(title, rf"\A(?:{_ARTICLE_PATTERN}) ", "")


def is_sequel(title: Column) -> Column:
    """Check whether the title has a sequel number, as in ``Harbor 2`` or ``Harbor IV: Low Tide``."""
    return title.rlike(_SEQUEL_PATTERN)


def extract_sequel_base(title: Column) -> Column:
    """Extract the text before the sequel number, using the first number if several match."""
    return regexp_extract(title, _SEQUEL_PATTERN, 1)


def extract_sequel_number(title: Column) -> Column:
    """Extract the sequel number (2 to 10), or null if the title is not a sequel."""
    map_entries = [
        lit(entry)
        for number, roman in enumerate(ROMAN_NUMERALS, start=2)
        for entry in (str(number), number, roman, number)
    ]
    return try_element_at(
        create_map(*map_entries), regexp_extract(title, _SEQUEL_PATTERN, 2)
    )
