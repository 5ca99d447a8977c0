"""Command-line interface. Jobs print their counts as JSON and exit non-zero on failure."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from farelake.plans import compaction, gold, serving, silver
from farelake.plans.etl import STAGES, Etl
from farelake.registry import QUERIES
from farelake.session import create_session
from farelake.settings import Settings, load_settings
from farelake.sources.catalog import register_table, require_lasting_catalog
from farelake.sources.parquet import ParquetTable
from farelake.sources.silver import VersionedSilver, open_silver

Job = Callable[[SparkSession, Settings, argparse.Namespace], object]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given on the command line."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{_get_doc_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    if options.command == "query":
        _query(_build_session(options), options)
    else:
        settings = load_settings(options.settings)
        print(json.dumps(options.job(_build_session(options), settings, options)))


def _run(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> object:
    """Load raw files into Bronze, Bronze into Silver and Silver into the database."""
    etl = _build_etl(spark, settings, options.name)
    return {options.stage: etl.run_stage(options.stage)} if options.stage else etl.run()


def _validate(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> object:
    """Count the valid and invalid trips of each month in the database."""
    report_df = serving.validation_report(settings.serving.open(spark))
    return [row.asDict() for row in report_df.collect()]


def _summarize(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> object:
    """Rebuild the Gold daily summary from Silver."""
    gold_table = ParquetTable(spark, settings.folders.gold)
    gold.build_daily_summary(open_silver(spark, settings.folders.silver), gold_table)
    return {"days": gold_table.read().count()}


def _register(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> object:
    """Register the Silver and Gold tables in the session's catalog."""
    require_lasting_catalog(spark)
    catalog = settings.catalog
    folders = settings.folders
    versioned_silver = VersionedSilver(spark, folders.silver)
    if versioned_silver.exists():
        trips = versioned_silver.register(catalog.database, catalog.silver_table)
    else:
        silver_table = open_silver(spark, folders.silver)
        trips = register_table(silver_table, catalog.database, catalog.silver_table)
    daily = register_table(
        ParquetTable(spark, folders.gold), catalog.database, catalog.gold_table
    )
    return [trips, daily]


def _backfill(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> object:
    """Rebuild one month of Silver from Bronze, leaving the other months as they are."""
    silver_table = open_silver(spark, settings.folders.silver)
    scan = _build_etl(spark, settings).scan()
    if not settings.files.allow_empty:
        silver.check_no_empty_overwrite(silver_table, scan)
    silver.backfill_month(scan.rows, silver_table, options.year, options.month)
    return {"rows": silver_table.read_period(options.year, options.month).count()}


def _compact(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> object:
    """Compact small files in the Silver table."""
    return {"months": compaction.compact(open_silver(spark, settings.folders.silver))}


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result_df = QUERIES[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _build_etl(
    spark: SparkSession, settings: Settings, run_name: str | None = None
) -> Etl:
    folders, files = settings.folders, settings.files
    return Etl(
        spark,
        source=folders.source,
        bronze_path=folders.bronze,
        silver_path=folders.silver,
        serving=settings.serving.open(spark),
        progress_path=f"{folders.runs}/{run_name}" if run_name else None,
        columns=files.columns,
        match_by_name=files.match_by_name,
        own_columns=files.own_columns,
        allow_empty=files.allow_empty,
        strict=files.strict,
        versioned=folders.versioned_silver,
    )


def _build_session(options: argparse.Namespace) -> SparkSession:
    return create_session(options.master, dict(options.conf))


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "farelake", description="A lakehouse for taxi trip records."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_spark_conf,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(name: str, job: Job) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=_get_doc_summary(job))
        subparser.add_argument(
            "settings", help="the TOML file that describes the lakehouse"
        )
        subparser.set_defaults(job=job)
        return subparser

    run = add_job("run", _run)
    run.add_argument(
        "--name", help="record progress under this name, and resume a run that has it"
    )
    run.add_argument("--stage", choices=STAGES, help="run only this stage")
    add_job("validate", _validate)
    add_job("summarize", _summarize)
    add_job("register", _register)
    backfill = add_job("backfill", _backfill)
    backfill.add_argument("year", type=int)
    backfill.add_argument("month", type=int, choices=range(1, 13), metavar="month")
    add_job("compact", _compact)

    query = subparsers.add_parser("query", help=_get_doc_summary(_query))
    query.add_argument("name", choices=list(QUERIES), metavar="name")
    query.add_argument("data_dir", help="the folder that holds <table>.parquet")
    query.add_argument(
        "--output", help="a new folder for the whole result; else a few rows show"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
