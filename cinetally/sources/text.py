"""Readers and writers for catalog text files (UTF-8, one movie per line)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from cinetally.functions.lines import HEADER_LINE
from cinetally.sources.folders import require_absent
from cinetally.sources.tables import FILES_PER_BATCH

_VISIBLE_FILE_OPTIONS = {"pathGlobFilter": "[!_.]*", "recursiveFileLookup": True}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory (recursively) or glob into a ``value`` column, one row per line.

    A leading byte order mark is dropped, both LF and CRLF line endings are accepted, invalid UTF-8
    bytes are replaced with U+FFFD, and files whose names start with ``_`` or ``.`` are skipped.
    """
    return _sanitize_utf8(spark.read.text(path, **_VISIBLE_FILE_OPTIONS))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from files as they arrive in a directory, decoded as in :func:`read_lines`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _sanitize_utf8(reader.text(path, **_VISIBLE_FILE_OPTIONS))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``value`` column verbatim as text. ``path`` must not exist yet."""
    require_absent(lines.sparkSession, path)
    lines.select("value").write.text(path)


def write_lines_with_header(lines: DataFrame, path: str) -> None:
    """Write well-formed lines like :func:`write_lines`, with a header in every file."""
    require_absent(lines.sparkSession, path)
    # Only the CSV writer can add a header to each file. With a single column, a separator that no
    # line can contain, and quote escaping and trimming disabled, it writes the lines verbatim.
    lines.select(col("value").alias(HEADER_LINE)).write.csv(
        path,
        header=True,
        sep="\r",
        lineSep="\n",
        escapeQuotes=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _sanitize_utf8(lines: DataFrame) -> DataFrame:
    return lines.select(make_valid_utf8("value").alias("value"))
