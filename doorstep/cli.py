"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans.backfill import backfill
from doorstep.plans.daily_run import run_training
from doorstep.plans.intake import screen_extract
from doorstep.plans.item_tables import (
    DatePartitionedItemTable,
    RangePartitionedItemTable,
)
from doorstep.plans.model_store import ModelStore
from doorstep.plans.refresh import run_daily_refresh
from doorstep.plans.scoring import score_stops
from doorstep.queries.catalog import all_queries
from doorstep.session import build_session
from doorstep.settings import (
    DEFAULT_BOOSTING_CONFIG,
    DEFAULT_RULES,
    BoostingConfig,
    TrainingDataRules,
)
from doorstep.sources.database import Database
from doorstep.sources.files import HadoopPath
from doorstep.sources.tables import (
    DELIVERY_ITEMS,
    EXTRACT_ROWS,
    ITEM_CHANGES,
    PLANNED_STOPS,
    SERVED_PREDICTIONS,
)
from doorstep.streaming.completions import DriverSessions, RouteGaps
from doorstep.streaming.items import (
    CurrentItems,
    DriverVolume,
    HourlyCompletions,
    RouteRemainingTime,
)
from doorstep.streaming.labels import AreaHourMeans
from doorstep.streaming.predictions import PredictionMatches, StopScores

Command = Callable[[argparse.Namespace], None]

# Maps each live table to its streaming job class and source tables.
_LIVE_TABLES = {
    "items": (CurrentItems, [ITEM_CHANGES]),
    "driver-volume": (DriverVolume, [ITEM_CHANGES]),
    "hourly-completions": (HourlyCompletions, [ITEM_CHANGES]),
    "remaining-time": (RouteRemainingTime, [ITEM_CHANGES]),
    "route-gaps": (RouteGaps, [DELIVERY_ITEMS]),
    "driver-sessions": (DriverSessions, [DELIVERY_ITEMS]),
    "area-hour-means": (AreaHourMeans, [EXTRACT_ROWS]),
    "prediction-matches": (PredictionMatches, [SERVED_PREDICTIONS, DELIVERY_ITEMS]),
    "stop-scores": (StopScores, [PLANNED_STOPS]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    arguments.command(arguments)


def _train(arguments: argparse.Namespace) -> None:
    """Train on the recent items and publish the model."""
    rules = TrainingDataRules(lookback_days=arguments.lookback_days)
    settings = BoostingConfig(max_rounds=arguments.max_rounds)
    items = _read_training_items(build_session(), arguments, rules)
    _print_rows(
        run_training(items, arguments.as_of, arguments.output_root, rules, settings)
    )


def _score(arguments: argparse.Namespace) -> None:
    """Score planned stops with the latest published model."""
    score_stops(
        build_session().read.parquet(arguments.stops),
        arguments.output_root,
        arguments.scores,
    )


def _refresh(arguments: argparse.Namespace) -> None:
    """Merge the day's changes into a stored item table, retrain, publish, and requote the stops not yet departed."""
    spark = build_session()
    settings = BoostingConfig(max_rounds=arguments.max_rounds)
    changes = ITEM_CHANGES.read(spark, arguments.changes)
    stops = PLANNED_STOPS.read(spark, arguments.stops)
    items = RangePartitionedItemTable(spark, arguments.table)
    quotes = run_daily_refresh(
        items, changes, stops, arguments.as_of, arguments.output_root, settings=settings
    )
    _print_rows(quotes.groupBy("model_version").count().sort("model_version"))


def _export(arguments: argparse.Namespace) -> None:
    """Export the latest published model as plain tables of tree nodes, category codes and means."""
    spark = build_session()
    store = ModelStore.at(spark, arguments.output_root)
    store.load_bundle(store.latest_version()).export(
        HadoopPath(spark, arguments.folder)
    )


def _backfill(arguments: argparse.Namespace) -> None:
    """Backfill the averages for past daily runs."""
    items = DELIVERY_ITEMS.read(build_session(), arguments.items)
    _print_rows(
        backfill(
            items, arguments.first_day, arguments.last_day, arguments.output_root
        ).sort("model_version")
    )


def _ingest(arguments: argparse.Namespace) -> None:
    """Load items into a date-partitioned table, overwriting the partitions present in the input."""
    spark = build_session()
    DatePartitionedItemTable(spark, arguments.table).load(
        DELIVERY_ITEMS.read(spark, arguments.items)
    )


def _merge(arguments: argparse.Namespace) -> None:
    """Merge a batch of change log records into a stored item table."""
    spark = build_session()
    table = RangePartitionedItemTable(spark, arguments.table)
    if arguments.start_from:
        table.load(DELIVERY_ITEMS.read(spark, arguments.start_from))
    table.merge(ITEM_CHANGES.read(spark, arguments.changes))


def _screen(arguments: argparse.Namespace) -> None:
    """Validate another depot's extract and split it into accepted and rejected rows."""
    result = screen_extract(
        build_session().read.parquet(arguments.extract), arguments.output
    )
    _print_rows(result.rejected.groupBy("reason").count().sort("reason"))


def _follow(arguments: argparse.Namespace) -> None:
    """Update a live table by streaming Parquet files from <inbox>/<input table name>."""
    spark, (job_class, source_tables) = build_session(), _LIVE_TABLES[arguments.name]
    if job_class in (StopScores, RouteRemainingTime) and not arguments.output_root:
        raise SystemExit(
            f"{arguments.name} needs --output-root, the folder of the published runs"
        )
    if job_class is StopScores:
        job = StopScores(spark, arguments.table, arguments.output_root)
    elif job_class is RouteRemainingTime:
        store = ModelStore.at(spark, arguments.output_root)
        job = RouteRemainingTime(
            spark, arguments.table, store.load_bundle(store.latest_version()).means
        )
    else:
        job = job_class(spark, arguments.table)
    streams = (
        table.read_stream(spark, f"{arguments.inbox}/{table.name}")
        for table in source_tables
    )
    job.start(*streams, every=arguments.every).awaitTermination()


def _query(arguments: argparse.Namespace) -> None:
    """Run a query against a data directory and show or write its result."""
    result = all_queries()[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _read_training_items(
    spark: SparkSession, arguments: argparse.Namespace, rules: TrainingDataRules
) -> DataFrame:
    if arguments.database:
        database = Database(HadoopPath(spark, arguments.database).read_json())
        return database.load_items(spark, arguments.items, arguments.as_of, rules)
    readers = {
        "parquet": lambda: DELIVERY_ITEMS.read(spark, arguments.items),
        "catalog": lambda: spark.table(arguments.items),
        "ingested": lambda: DatePartitionedItemTable(
            spark, arguments.items
        ).read_for_run(arguments.as_of, rules),
        "merged": lambda: RangePartitionedItemTable(spark, arguments.items).read(),
    }
    return DELIVERY_ITEMS.conform(readers[arguments.source]())


def _print_rows(summary: DataFrame) -> None:
    for row in summary.collect():
        print(json.dumps(row.asDict(), ensure_ascii=False))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="doorstep", description="Learn the minutes that one delivery item takes."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    train_parser = add_command("train", _train, "items", "output_root")
    source_group = train_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source",
        choices=("parquet", "catalog", "ingested", "merged"),
        default="parquet",
    )
    source_group.add_argument(
        "--database",
        help="JSON file of JDBC settings; items is then a table in that database",
    )
    train_parser.add_argument(
        "--lookback-days", type=int, default=DEFAULT_RULES.lookback_days
    )
    now = datetime.now(timezone.utc).replace(microsecond=0)
    for run_parser in (
        train_parser,
        add_command("refresh", _refresh, "table", "changes", "stops", "output_root"),
    ):
        run_parser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=now,
            help="the run's start, UTC if zone-less",
        )
        run_parser.add_argument(
            "--max-rounds", type=int, default=DEFAULT_BOOSTING_CONFIG.max_rounds
        )

    add_command("score", _score, "stops", "output_root", "scores")
    add_command("export", _export, "output_root", "folder")

    backfill_parser = add_command("backfill", _backfill, "items", "output_root")
    backfill_parser.add_argument("first_day", type=date.fromisoformat)
    backfill_parser.add_argument("last_day", type=date.fromisoformat)

    add_command("ingest", _ingest, "items", "table")
    add_command("merge", _merge, "changes", "table").add_argument(
        "--start-from", help="items to fill the table with first"
    )
    add_command("screen", _screen, "extract", "output")

    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument("name", choices=_LIVE_TABLES)
    follow_parser.add_argument("inbox")
    follow_parser.add_argument("table")
    follow_parser.add_argument(
        "--every",
        help='keep running, with a batch every "1 minute", say; else stop when caught up',
    )
    follow_parser.add_argument(
        "--output-root", help="the published runs, for the tables that need a model"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="new folder to write the whole result to"
    )

    add_command("list", _list)
    return parser
