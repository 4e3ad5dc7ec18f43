"""Synthetic corpora with edge cases, and assertions that check corpus queries against SQL."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cinetally.llm.tables import SCHEMAS
from tests.helpers import assert_same_rows, rows_of

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    "row_key row doc_key key words count n fingerprint similarity spans start length ids shard "
    "part host path rule verdict site score found tasks _salt"
).split()


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples and add all ``CLASHING_COLUMNS`` to it."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def make_docs_df(spark, rows):
    return make_df(spark, "doc_id bigint, text string", rows)


def generate_text(seed, length, vocabulary=5000):
    """Generate ``length`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def make_edge_case_rows(passage):
    """Return rows with null and duplicate ids, an exact duplicate, and empty and long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (None, None),
        (None, f"{generate_text(903, 50)} {passage}"),
        (None, generate_text(904, 50)),
        (905, f"{passage} {generate_text(905, 50)}"),
        (905, generate_text(906, 50)),
        (907, passage),
        (907, passage),
        (908, f"{generate_text(908, 60_000)} {passage}"),
    ]


def assert_rows_unchanged(result, docs, expected):
    """Assert that ``result`` has the schema of ``docs`` and exactly the expected ids and texts."""
    assert result.dtypes == docs.dtypes
    extra_values = ("extra",) * len(CLASHING_COLUMNS)
    assert_same_rows(rows_of(result), [(*row, *extra_values) for row in expected])


def stored(data_dir, table_name, *columns):
    values = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values(), strict=True))


def assert_columns_match_sql(result, sql, data_dir):
    """Assert that the rows match DuckDB's result, comparing only the columns ``sql`` selects."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(sql)
        assert_same_rows(rows_of(result.select(expected.columns)), expected.fetchall())


def assert_no_python_udfs(spark, monkeypatch, build_df):
    """Assert that no plan checkpointed or returned by ``build_df`` runs Python on executors."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    result = build_df().checkpoint()
    assert not [
        plan for plan in plans if any(s in plan for s in ("Python", "Arrow", "Pandas"))
    ]
    return result
