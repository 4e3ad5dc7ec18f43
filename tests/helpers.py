"""DataFrame builders, assertions, and pure-Python reference implementations of catalog logic."""

import math
import re
from collections import Counter, defaultdict
from contextlib import contextmanager, suppress
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cinetally.operators import joins
from tests.samples import ARROW_SCHEMAS


def make_table_df(spark, table_name, rows):
    """Create a DataFrame from tuples using the schema of a standard table."""
    columns = ARROW_SCHEMAS[table_name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def make_lines_df(spark, lines):
    return spark.createDataFrame(
        pa.table({"value": pa.array(list(lines), pa.string())})
    )


def stored_rows(data_dir, table_name):
    return _arrow_to_tuples(
        pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=[*ARROW_SCHEMAS[table_name]]
        )
    )


def rows_of(result):
    """Collect a DataFrame's rows as tuples in a stable but arbitrary order."""
    return sort_rows(_arrow_to_tuples(result.toArrow()))


def sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: repr([cell for cell in row if not isinstance(cell, float)]),
    )


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(result, sql, data_dir):
    """Assert that the schema and rows match DuckDB's result for ``sql`` on the same tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in ARROW_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_arrow_to_tuples(actual), _arrow_to_tuples(expected))


def list_part_files(folder):
    return sorted(Path(folder).glob("part-*"))


def read_folder_text(folder):
    """Return the contents of a directory's part files, concatenated in file name order."""
    return "".join(path.read_bytes().decode() for path in list_part_files(folder))


def format_report_text(counts):
    return "".join(f"{key}\t{counts[key]}\n" for key in sorted(counts, key=str.encode))


def snapshot_folder(folder):
    """Map every file under a directory to its contents, for asserting that nothing changed."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@contextmanager
def settings(spark, values):
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle_bytes(spark, action):
    """Return the total size of the shuffle files left by calling ``action`` (local mode only)."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def get_shuffle_file_sizes():
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    before = get_shuffle_file_sizes()
    action()
    return sum(
        size for path, size in get_shuffle_file_sizes().items() if path not in before
    )


def force_shuffle_joins(monkeypatch):
    """Disable broadcasting of lookup tables and treat any key with over ten rows as a hot key."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(
        joins, "salted_join", partial(joins.salted_join, rows_per_task=10)
    )


def reference_words(text, min_length=4):
    tokens = re.split("[ \t\n\r\f]", text or "")
    words = (re.sub("[^a-z0-9]", "", token.lower()) for token in tokens)
    return [word for word in words if len(word) >= min_length]


def reference_counts(movies):
    """Compute all report counts for ``(movie_id, title, year, genres)`` rows, with no threshold."""
    counts = Counter()
    for _, title, year, genres in movies:
        counts.update(
            ("genres", genre.lower()) for genre in genres or [] if genre is not None
        )
        counts.update(("words", word) for word in reference_words(title))
        counts["years", "0" if year is None else year] += 1
    return counts


def reference_features(movies):
    features = defaultdict(set)
    for movie_id, title, _, genres in movies:
        features[movie_id].update(f"w:{word}" for word in reference_words(title))
        features[movie_id].update(
            f"g:{g.lower()}" for g in genres or [] if g is not None
        )
    return dict(features)


def reference_upsert(movies, changes):
    """Apply changes sequentially and return the resulting catalog rows with their change id."""
    catalog = defaultdict(list)
    for movie in movies:
        catalog[movie[0]].append((*movie, None))
    for change in sorted(changes, key=lambda change: (change[2], change[0])):
        change_id, movie_id, _, _, is_delete, *record = change
        catalog[movie_id] = [] if is_delete else [(movie_id, *record, change_id)]
    return [row for rows in catalog.values() for row in rows]


def _arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _cells_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
