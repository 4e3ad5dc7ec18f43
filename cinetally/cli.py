"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from cinetally.analytics.search import search_titles, build_word_completions
from cinetally.jobs.backfill import backfill_catalog
from cinetally.jobs.catalog import export_catalog, ingest_catalog
from cinetally.jobs.deliveries import gate_deliveries
from cinetally.jobs.reports import run_all_reports, run_report
from cinetally.jobs.upkeep import refresh_reports, upsert_catalog
from cinetally.operators.counts import DEFAULT_THRESHOLD
from cinetally.plans import all_queries
from cinetally.session import get_session
from cinetally.sources.folders import require_absent
from cinetally.sources.tables import write_table
from cinetally.sources.text import read_lines, stream_lines
from cinetally.streaming.reports import CatalogReports

Command = Callable[[SparkSession, argparse.Namespace], None]

_CATALOG_FILES_HELP = "catalog text file, folder or glob"
_CATALOG_TABLE_HELP = "Parquet table of movie_id, title, year and genres"
_DELIVERY_LOG_HELP = "Parquet table of delivered lines"
_CHANGE_LOG_HELP = "Parquet table of edits and deletes"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cinetally").setLevel(logging.INFO)
    try:
        args.run(get_session(f"cinetally {args.command}"), args)
    except (OSError, ValueError, PySparkException, Py4JError) as error:
        print(f"cinetally {args.command} failed: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cinetally", description="Movie catalog jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str,
        handler: Command,
        description: str,
        source_help: str,
        changes_help: str | None = None,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler, threshold=DEFAULT_THRESHOLD)
        subparser.add_argument("source", help=source_help)
        if changes_help is not None:
            subparser.add_argument("changes", help=changes_help)
        subparser.add_argument("output", help="folder to write")
        return subparser

    genres = add_job(
        "genres", _cmd_report, "count the movies of each genre", _CATALOG_FILES_HELP
    )
    years = add_job(
        "years",
        _cmd_report,
        "count the movies of each release year",
        _CATALOG_FILES_HELP,
    )
    words = add_job(
        "words", _cmd_report, "count the frequent title words", _CATALOG_FILES_HELP
    )
    reports = add_job(
        "reports",
        _cmd_all_reports,
        "write all three reports; resumable",
        _CATALOG_FILES_HELP,
    )
    watch = add_job(
        "watch",
        _cmd_watch,
        "keep the three reports current",
        "folder in which files land",
    )
    add_job(
        "ingest",
        _cmd_ingest,
        "turn catalog files into a typed table",
        _CATALOG_FILES_HELP,
    )
    add_job(
        "export",
        _cmd_export,
        "turn a typed table into catalog files",
        _CATALOG_TABLE_HELP,
    )
    add_job("gate", _cmd_gate, "accept or reject delivered files", _DELIVERY_LOG_HELP)
    add_job(
        "backfill",
        _cmd_backfill,
        "fill in unknown years and genres",
        _CATALOG_TABLE_HELP,
        _DELIVERY_LOG_HELP,
    )
    add_job(
        "autocomplete",
        _cmd_autocomplete,
        "store a type-ahead table of title words",
        _CATALOG_TABLE_HELP,
    )
    add_job(
        "upsert",
        _cmd_upsert,
        "merge new edits into a stored catalog",
        _CATALOG_TABLE_HELP,
        _CHANGE_LOG_HELP,
    )
    refresh = add_job(
        "refresh",
        _cmd_refresh,
        "update the reports by edits",
        _CATALOG_TABLE_HELP,
        _CHANGE_LOG_HELP,
    )
    for subparser in (words, reports, watch, refresh):
        subparser.add_argument(
            "threshold",
            nargs="?",
            type=int,
            default=DEFAULT_THRESHOLD,
            help="list the words that occur more often than this (default: %(default)s)",
        )
    for subparser in (genres, years, words):
        subparser.add_argument(
            "--files", type=_positive_int, default=1, help="sorted files (default: 1)"
        )
    for subparser in (reports, refresh):
        subparser.add_argument(
            "--files", type=_positive_int, help="per report (default: by its size)"
        )
    watch.add_argument(
        "--every", help='poll at this interval, e.g. "1 minute"; default: run once'
    )

    search = subparsers.add_parser(
        "search", help="show the movies that best match search texts"
    )
    search.set_defaults(run=_cmd_search)
    search.add_argument("source", help=_CATALOG_TABLE_HELP)
    search.add_argument("texts", nargs="+", metavar="text")
    search.add_argument(
        "--hits", type=_positive_int, default=20, help="per text (default: 20)"
    )

    subparsers.add_parser("list", help="list the named queries")
    query = subparsers.add_parser(
        "query", help="run a named query over a folder of tables"
    )
    query.set_defaults(run=_cmd_query)
    query.add_argument(
        "name", choices=list(all_queries()), metavar="name", help="see 'list'"
    )
    query.add_argument("data_dir", help="folder that holds the standard Parquet tables")
    query.add_argument(
        "--output", help="where a query that writes files should put them"
    )
    query.add_argument(
        "--save", help="write the result here as Parquet instead of showing it"
    )
    return parser


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"not a positive integer: {text!r}")
    return int(text)


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> None:
    run_report(
        spark, args.command, args.source, args.output, args.threshold, args.files
    )


def _cmd_all_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    run_all_reports(spark, args.source, args.output, args.threshold, args.files)


def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    CatalogReports(stream_lines(spark, args.source), args.output, args.threshold).run(
        args.every
    )


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest_catalog(read_lines(spark, args.source), args.output)


def _cmd_export(spark: SparkSession, args: argparse.Namespace) -> None:
    export_catalog(spark.read.parquet(args.source), args.output)


def _cmd_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    gate_deliveries(spark.read.parquet(args.source), args.output)


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    backfill_catalog(
        spark.read.parquet(args.source), spark.read.parquet(args.changes), args.output
    )


def _cmd_autocomplete(spark: SparkSession, args: argparse.Namespace) -> None:
    require_absent(spark, args.output)
    write_table(build_word_completions(spark.read.parquet(args.source)), args.output)


def _cmd_upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    upsert_catalog(
        spark.read.parquet(args.source), spark.read.parquet(args.changes), args.output
    )


def _cmd_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    movies = spark.read.parquet(args.source)
    changes = spark.read.parquet(args.changes)
    refresh_reports(
        movies, changes, args.output, threshold=args.threshold, num_files=args.files
    )


def _cmd_search(spark: SparkSession, args: argparse.Namespace) -> None:
    hits = search_titles(spark.read.parquet(args.source), args.texts, args.hits)
    hits.orderBy("search_text", "hit_rank").show(
        len(args.texts) * args.hits, truncate=80
    )


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    options = {} if args.output is None else {"output": args.output}
    if options and "output" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} writes no files; use --save to keep its result")
    if args.save is None:
        query(spark, args.data_dir, **options).show(truncate=80)
    else:
        require_absent(spark, args.save)
        write_table(query(spark, args.data_dir, **options), args.save)
