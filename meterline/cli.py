"""Load, maintain and report on mobile data charging records."""

from __future__ import annotations

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import SparkSession

from meterline.jobs import compaction, erasure, repair, retention, upsert
from meterline.jobs.edits import get_archive_folder
from meterline.jobs.load import load_records
from meterline.jobs.replay import IdempotentLoader, load_new_files
from meterline.layout import ACCEPTED, RAW, REJECTED
from meterline.operators.records import (
    FILENAME_SOURCES,
    RADIO_SOURCES,
    DEFAULT_ENRICHMENT,
    Enrichment,
)
from meterline.plans.catalogue import QUERIES
from meterline.session import configured
from meterline.sinks.datasets import (
    SINKS,
    CatalogTable,
    Dataset,
    Outputs,
    ParquetFolder,
)
from meterline.sources.landing import DEFAULT_PATTERN, Landing
from meterline.sources.tables import SCHEMAS
from meterline.streaming import monitors
from meterline.streaming.ingest import run_stream

LAYOUTS = {"accepted": ACCEPTED, "rejected": REJECTED}
MONITORS = {
    "hourly-usage": monitors.HourlyUsage,
    "reject-rate": monitors.RejectRate,
    "last-seen": monitors.SimLastSeen,
    "spend-alerts": monitors.SpendAlerts,
    "first-deliveries": monitors.FirstDeliveries,
    "activity": monitors.ActivityPeriods,
}

# ``add_argument`` options for every subcommand argument.
_ARGUMENT_SPECS = {
    "input": {"nargs": "?", "default": "input", "help": "the landing folder"},
    "pattern": {
        "nargs": "?",
        "default": DEFAULT_PATTERN,
        "help": "the files to load from it",
    },
    "checkpoint": {
        "nargs": "?",
        "default": "chk-point-dir",
        "help": "the stream's checkpoint",
    },
    "accepted": {
        "nargs": "?",
        "default": "output",
        "help": "where accepted records go",
    },
    "rejected": {
        "nargs": "?",
        "default": "outputErr",
        "help": "where rejected records go",
    },
    "manifest": {"nargs": "?", "default": "processed", "help": "the manifest folder"},
    "files_per_batch": {
        "nargs": "?",
        "default": 1,
        "type": int,
        "help": "most files in a batch",
    },
    "records": {"help": "Parquet with the 417 raw fields and raw_filename"},
    "table": {"help": "an external catalog table"},
    "dataset": {
        "help": "a folder of loaded records or, with --sink table, a catalog table"
    },
    "location": {"help": "the table's folder, which may hold loaded records already"},
    "summary": {"help": "the folder of daily totals"},
    "first_kept_month": {"type": int, "help": "yyyyMM; earlier months expire"},
    "requests": {"help": "Parquet with subscribers' requests"},
    "register": {"help": "Parquet with the subscriber register"},
    "set_aside": {"help": "the folder for records without ids"},
    "monitor": {"choices": MONITORS, "help": "the table to keep current"},
    "folder": {"help": "the folder for the monitor's table and checkpoint"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name that `queries` lists",
    },
    "data_dir": {"help": "the folder with the input tables"},
    "--output": {
        "help": "write Parquet to this new folder instead of showing the first rows"
    },
    "--journal": {"help": "a new folder; a failed run is completed by naming it again"},
    "--layout": {
        "choices": LAYOUTS,
        "default": "accepted",
        "help": "what the table holds",
    },
    "--sink": {
        "choices": SINKS,
        "default": "parquet",
        "help": "folders or catalog tables",
    },
    "--unclassified": {
        "help": "where records go that are neither accepted nor rejected"
    },
    "--until-idle": {
        "action": "store_true",
        "help": "end once the present files are read",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "stamp with this time, not with now",
    },
    "--filename-source": {
        "choices": FILENAME_SOURCES,
        "default": DEFAULT_ENRICHMENT.filename_source,
        "help": "store the delivered file's name or path, or the name in the last field",
    },
    "--radio-source": {
        "choices": RADIO_SOURCES,
        "default": DEFAULT_ENRICHMENT.radio_source,
        "help": "decode station and cell from short locations, full-length ones, or either",
    },
}
_INPUT_ARGS = ("input", "pattern")
_OUTPUT_ARGS = ("accepted", "rejected", "manifest", "--sink", "--unclassified")
_ENRICHMENT_ARGS = ("--load-time", "--filename-source", "--radio-source")

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[Command, tuple[str, ...]] = {}


def _register_command(*arg_names: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arg_names
        return handler

    return register


@_register_command(
    *_INPUT_ARGS,
    "checkpoint",
    *_OUTPUT_ARGS,
    "files_per_batch",
    *_ENRICHMENT_ARGS,
    "--until-idle",
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Load files as they land, each exactly once, until stopped."""
    run_stream(
        spark,
        args.input,
        args.pattern,
        args.checkpoint,
        args.accepted,
        args.rejected,
        args.manifest,
        args.files_per_batch,
        sink=args.sink,
        unclassified=args.unclassified,
        load_time=args.load_time,
        enrichment=_build_enrichment(args),
        until_idle=args.until_idle,
    )


@_register_command(*_INPUT_ARGS, *_OUTPUT_ARGS, *_ENRICHMENT_ARGS)
def load_new(spark: SparkSession, args: Namespace) -> None:
    """Load landing zone files that are not yet in the manifest."""
    landing_zone = Landing(args.input, args.pattern)
    load_new_files(
        spark,
        landing_zone,
        _build_outputs(args),
        args.load_time,
        _build_enrichment(args),
    )


@_register_command("records", *_OUTPUT_ARGS, *_ENRICHMENT_ARGS, "--journal")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load historical raw records in a single batch."""
    raw_df = spark.read.schema(RAW.ddl).parquet(args.records)
    options = {"load_time": args.load_time, "enrichment": _build_enrichment(args)}
    if args.journal:
        IdempotentLoader(_build_outputs(args), args.journal, **options).load(raw_df)
    else:
        load_records(raw_df, _build_outputs(args), **options)


@_register_command("monitor", "folder", *_INPUT_ARGS, "files_per_batch", "--until-idle")
def watch(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a monitor's table from the landing zone."""
    raw_df = Landing(args.input, args.pattern).stream(spark, args.files_per_batch)
    MONITORS[args.monitor](args.folder).start(
        raw_df, args.until_idle
    ).awaitTermination()


@_register_command("table", "location", "--layout")
def create_table(spark: SparkSession, args: Namespace) -> None:
    """Create a catalog table for accepted or rejected records."""
    CatalogTable(args.table, LAYOUTS[args.layout]).create(spark, args.location)


@_register_command("dataset", "--sink", "--layout")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files into larger ones."""
    with _maintenance_context(spark, args.sink, args.dataset, args.layout) as dataset:
        compaction.compact(spark, dataset)


@_register_command("dataset", "summary", "first_kept_month", "--sink")
def expire(spark: SparkSession, args: Namespace) -> None:
    """Replace records from expired months with daily totals."""
    summary = retention.UsageSummary(args.summary)
    with _maintenance_context(spark, args.sink, args.dataset) as dataset:
        retention.expire_months(spark, dataset, summary, args.first_kept_month)


@_register_command("dataset", "requests", "--sink", "--layout")
def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete records covered by subscriber erasure requests."""
    requests_df = spark.read.schema(SCHEMAS["subscriber_requests"]).parquet(
        args.requests
    )
    with _maintenance_context(spark, args.sink, args.dataset, args.layout) as dataset:
        erasure.erase_subscribers(dataset, requests_df)


@_register_command("dataset", "set_aside", *_INPUT_ARGS, "--sink", "--load-time")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert newly landed files into a dataset of current records."""
    landing_zone = Landing(args.input, args.pattern)
    quarantine = ParquetFolder(args.set_aside, RAW)
    with _maintenance_context(spark, args.sink, args.dataset) as dataset:
        upsert.upsert_files(spark, landing_zone, dataset, quarantine, args.load_time)


@_register_command("register", "accepted", "rejected", "--sink", "--load-time")
def recover(spark: SparkSession, args: Namespace) -> None:
    """Repair rejects from the subscriber register and move valid ones to the accepted dataset."""
    subscriptions_df = spark.read.schema(SCHEMAS["subscriptions"]).parquet(
        args.register
    )
    accepted = SINKS[args.sink](args.accepted, ACCEPTED)
    with _maintenance_context(spark, args.sink, args.rejected, "rejected") as rejected:
        repair.recover_rejects(rejected, subscriptions_df, accepted, args.load_time)


@_register_command("query", "data_dir", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a data folder."""
    result_df = QUERIES[args.query](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


@contextmanager
def _maintenance_context(
    spark: SparkSession, sink: str, name: str, layout: str = "accepted"
) -> Iterator[Dataset]:
    dataset = SINKS[sink](name, LAYOUTS[layout])
    yield dataset
    if (archive := get_archive_folder(spark, dataset)).exists():
        print(f"Replaced files are kept until you delete them: {archive.path}")


def _build_outputs(args: Namespace) -> Outputs:
    return Outputs.route(
        args.accepted, args.rejected, args.manifest, args.sink, args.unclassified
    )


def _build_enrichment(args: Namespace) -> Enrichment:
    return Enrichment(args.filename_source, args.radio_source)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("meterline", description=__doc__)
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    parser.add_argument(
        "--log-level",
        choices=("DEBUG", "INFO", "WARNING"),
        default="INFO",
        help="DEBUG adds Spark's full progress report for each batch",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENT_SPECS[name])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in QUERIES.items():
            print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterline").setLevel(args.log_level)
    builder = SparkSession.builder.appName(f"meterline {args.command}")
    builder = builder.config("spark.sql.session.timeZone", "UTC")
    spark = (builder.enableHiveSupport() if args.hive else builder).getOrCreate()
    with configured(spark):
        args.run(spark, args)
