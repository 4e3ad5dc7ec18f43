"""Propagate document labels to web pages with the same text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
    xxhash64,
)

from cinetally.operators.joins import lookup_join
from cinetally.sources.scratch import checkpoint

# HTML entities to unescape. The ampersand must come last to avoid double unescaping.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#x27;": "'",
    "&#39;": "'",
    "&amp;": "&",
}


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a checkpointed table of each page's ``page_id``, ``url`` and ``bad`` label.

    A page matches documents whose text equals its article body without the heading, ignoring
    spaces and newlines. ``bad`` is true if any matching document is labelled toxic or low quality,
    and null if the page has no text or no matching document has a label.
    """
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    doc_labels = checkpoint(labels.groupBy("doc_id").agg(F.max(is_bad).alias("bad")))
    content_labels = checkpoint(
        lookup_join(
            docs.select("doc_id", _content_key(col("text"))), doc_labels, ["doc_id"]
        )
        .groupBy("content")
        .agg(F.max("bad").alias("bad"))
    )
    article = regexp_extract(
        "html", r"(?is)<article\b[^>]*>(?:<h1>.*?</h1>)?(.*?)</article>", 1
    )
    text = regexp_replace(article, "<[^<>]*>", "")
    for entity, character in _HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    keyed_pages = pages.select("page_id", "url", _content_key(text))
    has_text = col("content") != xxhash64(lit(""))
    return checkpoint(
        lookup_join(keyed_pages, content_labels, ["content"], how="left").select(
            "page_id", "url", when(has_text, col("bad")).alias("bad")
        )
    )


def _content_key(text: Column) -> Column:
    normalized = replace(replace(coalesce(text, lit("")), lit(" ")), lit("\n"))
    return xxhash64(normalized).alias("content")
