"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output
and ``sf_dir`` is the directory of the corpus tables. Every stage except the last preserves its
input columns, including extra ones. Empty input produces empty output, and rows with a null or
duplicate id are evaluated on their own text.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinetally.llm.decontamination import drop_contaminated
from cinetally.llm.language import filter_by_language_score, train_language_model
from cinetally.llm.packing import assemble_sequences, pack_documents
from cinetally.llm.queries import build_piece_manifest
from cinetally.llm.secret_scan import redact_secrets
from cinetally.llm.simhash import drop_near_duplicates
from cinetally.llm.tables import load_corpus_table
from cinetally.session import get_session
from cinetally.sources.folders import require_absent, write_once
from cinetally.sources.scratch import new_scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on rows labeled with ``lang`` and keep documents mostly in one of those languages.

    Rows whose text is null or has no letters are dropped. A null ``lang`` alone never drops a row.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table; null texts are kept."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute character counts. Rows without credentials are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, treating null text as empty, and return the piece manifest."""
    return build_piece_manifest(pack_documents(docs))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back, so
    executor loss only recomputes part of one stage. It is deleted once the next stage completes.
    """
    docs = load_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = new_scratch_path(spark, name)
        stage_output = write_once(spark, path, result.write.parquet)
        if previous_output is not None:
            previous_output.remove()
        docs = spark.read.schema(result.schema).parquet(path)
        previous_output = stage_output
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="Parquet folder to write; it must not exist yet")
    args = parser.parse_args(argv)
    spark = get_session("corpus pipeline")
    require_absent(spark, args.output)
    assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
