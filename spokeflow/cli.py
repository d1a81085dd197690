"""Command-line interface with one subcommand per job, for use with any scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from spokeflow import schemas
from spokeflow.errors import SpokeflowError
from spokeflow.models.clustering import ClusterSettings
from spokeflow.models.forest import ForestSettings
from spokeflow.operators import audit, deliveries
from spokeflow.periods import Clock, MonthRange, as_utc
from spokeflow.plans import (
    backfill,
    hourly,
    ingest,
    placeholders,
    refresh,
    scoring,
    training,
)
from spokeflow.queries.catalog import all_queries
from spokeflow.session import build_session
from spokeflow.sources.archives import ARCHIVE_SUFFIX, read_archive_folder
from spokeflow.sources.feeds import read_poll_folder
from spokeflow.storage.table import FileLimits
from spokeflow.storage.warehouse import Warehouse, read_parquet
from spokeflow.streaming import polls, rides, snapshots
from spokeflow.streaming.batches import StreamSettings, read_landing_stream

# Input schema of each stream's landing directory, keyed by stream name.
STREAM_INPUTS = {
    "status": schemas.FEED_POLLS,
    "stations": schemas.FEED_POLLS,
    "forecast": schemas.FEED_POLLS,
    "archives": schemas.TRIP_ARCHIVES,
    "hourly": schemas.TRIP_ROWS,
    "board": schemas.SNAPSHOTS,
    "features": schemas.SNAPSHOTS,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spokeflow").setLevel(logging.INFO)
    try:
        args.command(Warehouse(build_session(), args.warehouse), args)
    except (SpokeflowError, AnalysisException) as error:
        print(f"spokeflow: {error}", file=sys.stderr)
        return 1
    return 0


def _run_init(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Initialize a warehouse by copying existing Parquet tables."""
    warehouse.start_from(args.tables, schemas.BASE_TABLES)


def _run_ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load landed feed polls."""
    polls_df = _read_polls(warehouse, args)
    ingest.ingest_polls(warehouse, polls_df, _build_file_limits(args))
    poll_log_df = warehouse.read(schemas.POLL_LOG).join(
        polls_df, "poll_id", "left_semi"
    )
    poll_log_df.groupBy("accepted", "reason").count().orderBy("reason").show(
        truncate=False
    )


def _run_merge(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge placeholders into the live stations with matching codes and migrate their history."""
    placeholders.merge_placeholders(warehouse, _read_polls(warehouse, args))
    print(
        f"{warehouse.read(schemas.STATION_MERGES).count()} placeholders have been replaced so far"
    )


def _run_backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Backfill missing monthly ride archives."""
    archives_df = _read_archives(warehouse, args)
    counts = backfill.backfill(
        warehouse,
        archives_df,
        args.now(),
        args.lookback_months,
        args.time_zone,
        args.guarded,
    )
    print(f"loaded {sum(counts.values())} records for {len(counts)} months")


def _run_load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load decoded ride records, rejecting those that violate an integrity rule."""
    rides_df = read_parquet(warehouse.spark, args.rows, schemas.TRIP_ROWS)
    outcomes_df = backfill.validate_and_load(warehouse, rides_df, args.now())
    hourly.ensure_hourly(warehouse)
    hourly.rebuild_days(warehouse, deliveries.filter_complete_records(outcomes_df))
    outcomes_df.groupBy("outcome").count().orderBy("outcome").show()


def _run_rebuild(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Recompute hourly demand from the stored rides."""
    hourly.rebuild_hourly(
        warehouse, MonthRange.spanning(args.months) if args.months else None
    )


def _run_train(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Train the three models under one version and store their results."""
    as_of = args.now()
    training.train_all(warehouse, as_of, _build_training_settings(args), args.now)
    training.read_run_metrics(warehouse, as_of).show(truncate=False)


def _run_predict(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Forecast the next hour with a saved model."""
    print(
        f"stored {scoring.predict_live(warehouse, args.now(), args.version).count()} forecasts"
    )


def _run_refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest, backfill, train and predict, in that order."""
    source_dfs = _read_polls(warehouse, args), _read_archives(warehouse, args)
    refresh.refresh_all(
        warehouse, *source_dfs, args.now(), _build_training_settings(args), args.now
    )


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming query over a landing directory, resuming from its checkpoint."""
    if args.name == "forecast":
        start_stream = polls.LiveForecast(
            warehouse, limits=_build_file_limits(args)
        ).start
    else:
        streams = {
            "status": partial(polls.ingest_status, limits=_build_file_limits(args)),
            "stations": polls.upsert_stations,
            "archives": partial(
                rides.load_archives, now=args.now, guarded=args.guarded
            ),
            "hourly": rides.maintain_hourly_demand,
            "board": snapshots.maintain_status_board,
            "features": snapshots.describe_snapshots,
        }
        start_stream = partial(streams[args.name], warehouse)
    stream_df = read_landing_stream(
        warehouse.spark, args.landing, STREAM_INPUTS[args.name], args.files_per_batch
    )
    checkpoint = args.checkpoint or (warehouse.root / "checkpoints" / args.name).path
    start_stream(stream_df, StreamSettings(checkpoint, args.every)).awaitTermination()


def _run_audit(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run integrity checks on the stored tables and fail on any violation."""
    tables = {
        spec: warehouse.read(spec)
        for spec in audit.RULES
        if warehouse.table(spec).exists()
    }
    if not tables:
        raise SpokeflowError(f"there are no tables in {warehouse.root.path}")
    findings = audit.audit(tables, warehouse.read(schemas.STATIONS)).collect()
    for table, rule, checked, violations in findings:
        print(f"{table:26} {rule:12} {violations} of {checked} rows")
    if any(finding.violations for finding in findings):
        raise SpokeflowError("some rules are broken")


def _run_compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact a table's small files into a few sorted files."""
    warehouse.table(schemas.STORED_TABLES[args.table]).compact()


def _run_query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show or export the result of a predefined query; also works on a plain directory of Parquet tables."""
    query = all_queries()[args.name]
    cli_options = {"as_of": args.now(), "station_id": args.station}
    query_params = inspect.signature(query).parameters
    options = {
        name: value
        for name, value in cli_options.items()
        if name in query_params and value is not None
    }
    result = query(warehouse.spark, warehouse.root.path, **options)
    if args.station is not None:
        result = result.filter(result["station_id"] == args.station)
    if args.where:
        result = result.filter(args.where)
    if args.order_by:
        result = result.orderBy(*args.order_by)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _read_polls(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.json_folder:
        return read_poll_folder(warehouse.spark, args.json_folder)
    return read_parquet(warehouse.spark, args.polls, schemas.FEED_POLLS)


def _read_archives(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.zip_folder:
        return read_archive_folder(
            warehouse.spark, args.zip_folder, args.zip_suffix, not args.whole_files
        )
    return read_parquet(warehouse.spark, args.archives, schemas.TRIP_ARCHIVES)


def _build_file_limits(args: argparse.Namespace) -> FileLimits:
    return FileLimits(args.small_file_mib * 2**20, args.max_small_files)


def _build_training_settings(args: argparse.Namespace) -> training.TrainingSettings:
    return training.TrainingSettings(
        demand_lookback_days=None if args.all_history else args.lookback_days,
        forest=ForestSettings(trees=args.trees),
        clusters=ClusterSettings(exact_silhouette=not args.approx_silhouette),
    )


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def _parse_fixed_clock(text: str) -> Clock:
    try:
        fixed_time = as_utc(datetime.fromisoformat(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return lambda: fixed_time


def _parse_month(text: str) -> str:
    return datetime.strptime(text, "%Y%m").strftime("%Y%m")


def _build_parser() -> argparse.ArgumentParser:
    commands = {
        "init": (_run_init, _add_init_options),
        "ingest": (_run_ingest, _add_poll_options, _add_maintenance_options),
        "merge-placeholders": (_run_merge, _add_poll_options),
        "backfill": (
            _run_backfill,
            _add_time_options,
            _add_archive_options,
            _add_backfill_options,
            _add_validation_options,
        ),
        "load": (_run_load, _add_time_options, _add_load_options),
        "rebuild": (_run_rebuild, _add_rebuild_options),
        "train": (_run_train, _add_time_options, _add_training_options),
        "predict": (_run_predict, _add_time_options, _add_predict_options),
        "refresh": (
            _run_refresh,
            _add_time_options,
            _add_poll_options,
            _add_archive_options,
            _add_training_options,
        ),
        "stream": (
            _run_stream,
            _add_time_options,
            _add_stream_options,
            _add_maintenance_options,
            _add_validation_options,
        ),
        "audit": (_run_audit,),
        "compact": (_run_compact, _add_compact_options),
        "query": (_run_query, _add_time_options, _add_query_options),
    }
    parser = argparse.ArgumentParser(
        prog="spokeflow", description="Spark jobs for a docked bicycle network."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, *option_groups) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "warehouse", help="the folder that holds the tables and models"
        )
        for add_options in option_groups:
            add_options(subparser)
    return parser


def _add_init_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tables", required=True, help="a folder with one NAME.parquet per table"
    )


def _add_backfill_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lookback-months", type=int, default=deliveries.LOOKBACK_MONTHS
    )
    parser.add_argument(
        "--time-zone", default="UTC", help="the zone of the times in the exports"
    )


def _add_validation_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--guarded",
        action="store_true",
        help="refuse archived rides that name an unknown station",
    )


def _add_maintenance_options(parser: argparse.ArgumentParser) -> None:
    size = FileLimits.small_bytes // 2**20
    count = FileLimits.max_small_files
    parser.add_argument(
        "--small-file-mib",
        type=int,
        default=size,
        help="a file of snapshots is small below this",
    )
    parser.add_argument(
        "--max-small-files",
        type=int,
        default=count,
        help="a day with more of them is rewritten",
    )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rows", required=True, help="decoded ride records, as Parquet"
    )


def _add_rebuild_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--months",
        nargs="+",
        type=_parse_month,
        metavar="YYYYMM",
        help="the span to rebuild (default: all)",
    )


def _add_predict_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--version",
        help="the model version (default: the one that last wrote a forecast)",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAM_INPUTS)
    parser.add_argument(
        "--landing", required=True, help="the folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--every",
        help='keep running at an interval like "12 minutes" (default: catch up and stop)',
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--checkpoint",
        help="where the stream keeps its progress (default: in the warehouse)",
    )


def _add_compact_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", choices=schemas.STORED_TABLES)


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("--station", metavar="STATION_ID", help="only this station")
    parser.add_argument("--where", help="a SQL condition on the result")
    parser.add_argument("--order-by", nargs="+", metavar="COLUMN")
    parser.add_argument(
        "--output",
        help="write all rows as Parquet to this new folder instead of showing the first",
    )


def _add_time_options(parser: argparse.ArgumentParser) -> None:
    help_text = "an ISO time, UTC unless it says otherwise (default: now)"
    parser.add_argument(
        "--as-of",
        dest="now",
        metavar="TIME",
        type=_parse_fixed_clock,
        default=_utc_now,
        help=help_text,
    )


def _add_poll_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--polls", help="landed feed polls, as Parquet")
    source.add_argument(
        "--json-folder",
        help="downloaded feed documents, in one EPOCH_SECONDS subfolder per poll",
    )


def _add_archive_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--archives", help="landed archives, as Parquet")
    source.add_argument("--zip-folder", help="a folder of downloaded monthly zip files")
    parser.add_argument(
        "--zip-suffix",
        default=ARCHIVE_SUFFIX,
        help="what follows YYYYMM in their names",
    )
    parser.add_argument(
        "--whole-files",
        action="store_true",
        help="read them through Hadoop instead of by byte range",
    )


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    history = parser.add_mutually_exclusive_group()
    history.add_argument(
        "--lookback-days", type=int, default=training.DEFAULTS.demand_lookback_days
    )
    history.add_argument(
        "--all-history",
        action="store_true",
        help="train the forecaster on all hourly demand",
    )
    parser.add_argument(
        "--trees",
        type=int,
        default=training.DEFAULTS.forest.trees,
        help="the forecaster's size",
    )
    parser.add_argument(
        "--approx-silhouette",
        action="store_true",
        help="choose the number of groups in linear time",
    )
