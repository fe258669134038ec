"""Runs the position lake's jobs: the scheduled load, its repairs, the streams and the reports."""

import argparse
import inspect
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from fleetlake import schemas
from fleetlake.catalog import all_queries
from fleetlake.config import Settings, load_settings
from fleetlake.plans.audit import audit_loads
from fleetlake.plans.backfill import backfill_silver, read_ledger
from fleetlake.plans.facts import Planning, facts_stage
from fleetlake.plans.medallion import (
    run_publish_stages,
    run_medallion,
    count_table_rows,
)
from fleetlake.plans.packing import TARGET_FILE_BYTES, compact_silver_files
from fleetlake.plans.repair import compact_silver, replay_rejects
from fleetlake.plans.rollback import roll_back_ingestion_date
from fleetlake.session import ROCKSDB_STATE_STORE_CONFIG, build_session
from fleetlake.sources import api
from fleetlake.sources.inputs import read_bus_stops, read_with_schema, read_timetable
from fleetlake.sources.lake import Lake
from fleetlake.sources.pages import repartition_pages_if_needed
from fleetlake.streaming.deployment import STREAMS, start_stream

log = logging.getLogger(__name__)


def _load_environment(options: argparse.Namespace) -> tuple[Lake, Settings]:
    settings = load_settings(options.env, options.config, options.base)
    spark = build_session(options=ROCKSDB_STATE_STORE_CONFIG)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{settings.storage.silver}/_scratch")
    return Lake(spark, settings.storage), settings


def _load_planning(lake: Lake, options: argparse.Namespace) -> Planning | None:
    if not options.planning:
        return None
    return Planning(
        read_timetable(lake.spark, options.planning),
        read_bus_stops(lake.spark, options.planning),
    )


def _show(rows: DataFrame, limit: int = 100) -> None:
    rows.show(limit, truncate=40)


def _poll_api(lake: Lake, settings: Settings, poll_id: int | None) -> None:
    if not settings.api:
        raise SystemExit("polling needs an [api] section in the settings")
    resume = poll_id is not None
    api.poll(
        lake.pages, settings.api, poll_id if resume else int(time.time()), resume=resume
    )


def run(options: argparse.Namespace) -> None:
    """Poll the position API or take saved pages, and bring Bronze, Silver and Gold up to date."""
    lake, settings = _load_environment(options)
    pages = None
    if options.pages:
        pages = repartition_pages_if_needed(
            read_with_schema(lake.spark, options.pages, schemas.API_PAGE)
        )
    elif settings.api or options.poll_id is not None:
        _poll_api(lake, settings, options.poll_id)
    else:
        log.warning(
            "no --pages and no [api] in the settings: only catching up on what the lake holds"
        )
    _show(
        count_table_rows(
            run_medallion(
                lake.spark,
                settings,
                pages,
                options.rebuild,
                _load_planning(lake, options),
            )
        )
    )


def poll(options: argparse.Namespace) -> None:
    """Only save the pages that the position API offers now, for the streams to pick up."""
    _poll_api(*_load_environment(options), options.poll_id)


def facts(options: argparse.Namespace) -> None:
    """Bring lead time, distance, activity hours and, given planning data, punctuality up to date with Silver."""
    lake, _ = _load_environment(options)
    facts_stage(lake, _load_planning(lake, options))


def audit(options: argparse.Namespace) -> None:
    """Show, per ingestion date, what the loads counted and what Silver and the reject tables hold."""
    lake, _ = _load_environment(options)
    _show(audit_loads(lake).orderBy("data_particao", ascending=False))


def backfill(options: argparse.Namespace) -> None:
    """Load an archive of Bronze rows into Silver date by date, resuming where an earlier attempt stopped."""
    lake, settings = _load_environment(options)
    backfill_silver(
        lake,
        lake.spark.read.parquet(options.source),
        settings.rules,
        max_dates=options.max_dates,
    )
    run_publish_stages(lake, settings.grid_size)
    _show(read_ledger(lake).orderBy("data_particao"))


def compact(options: argparse.Namespace) -> None:
    """Set up Silver from a table that appends have filled with duplicates, and report what was removed."""
    lake, settings = _load_environment(options)
    if lake.silver.partitions():
        raise SystemExit(
            f"{lake.silver.path} already holds positions, which compacting would replace"
        )
    report = compact_silver(
        read_with_schema(lake.spark, options.source, schemas.POSITION), lake.silver
    )
    run_publish_stages(lake, settings.grid_size)
    _show(report.orderBy("data_posicao"))


def pack(options: argparse.Namespace) -> None:
    """Pack the small files that frequent loads leave in Silver into large ones, ordered by time."""
    lake, _ = _load_environment(options)
    for name, days in compact_silver_files(
        lake, options.file_mb * 2**20, options.since
    ).items():
        saved = sum(day.files_before - day.files_after for day in days)
        print(f"{name:16} {len(days)} days packed, {saved} files fewer")


def replay(options: argparse.Namespace) -> None:
    """Move the stored rejects that pass the rules now in the settings into Silver and Gold."""
    lake, settings = _load_environment(options)
    admitted = replay_rejects(lake, settings.rules).winners
    run_publish_stages(lake, settings.grid_size)
    _show(admitted.groupBy("came_from", "change_type").count())


def rollback(options: argparse.Namespace) -> None:
    """Withdraw the rows of one ingestion date from Silver, the reject tables and Gold, for good."""
    lake, settings = _load_environment(options)
    changes = roll_back_ingestion_date(
        lake, lake.bronze.read(), str(options.date), settings.rules, settings.grid_size
    )
    facts_stage(lake)
    _show(changes.groupBy("change_type").count())


def stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job on the lake."""
    lake, settings = _load_environment(options)
    timetable = (
        read_timetable(lake.spark, options.planning) if options.planning else None
    )
    start_stream(
        options.job, lake, settings, options.every, options.max_files, timetable
    ).awaitTermination()


def query(options: argparse.Namespace) -> None:
    """Run a ready-made query on the tables of a data folder, and show or store its result."""
    result = all_queries()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options.rows)


def queries(_options: argparse.Namespace) -> None:
    """List the ready-made queries and what each is for."""
    for name, function in all_queries().items():
        print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, named and described like the function that carries it out."""
    environment = argparse.ArgumentParser(add_help=False)
    environment.add_argument(
        "--env",
        default=os.environ.get("ENVIRONMENT", "dev"),
        help="dev, stg or prod (default: $ENVIRONMENT or dev)",
    )
    environment.add_argument(
        "--config", help="TOML settings (default: the packaged settings.toml)"
    )
    environment.add_argument(
        "--base",
        default="data",
        help="folder or URL under which relative storage roots lie",
    )

    planning = argparse.ArgumentParser(add_help=False)
    planning.add_argument(
        "--planning", help="folder with timetable.parquet and bus_stops.parquet"
    )

    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__)
    parser.add_argument("--log-level", default="INFO")
    parser.add_argument("--log-file", help="log to this file instead of the console")
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        purpose = inspect.getdoc(action)
        added = subcommands.add_parser(
            action.__name__, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(action=action)
        return added

    added = command(run, environment, planning)
    added.add_argument(
        "--rebuild",
        action="store_true",
        help="replace Silver by what Bronze yields instead of merging",
    )
    source = added.add_mutually_exclusive_group()
    source.add_argument("--pages", help="Parquet table of saved API pages")
    for polling in (source, command(poll, environment)):
        polling.add_argument(
            "--poll-id",
            type=int,
            help="finish this interrupted poll instead of starting a new one",
        )

    command(facts, environment, planning)
    command(audit, environment)

    added = command(backfill, environment)
    added.add_argument("source", help="Parquet table of Bronze rows")
    added.add_argument(
        "--max-dates", type=int, help="stop after this many ingestion dates"
    )

    command(compact, environment).add_argument(
        "source", help="Parquet table of trusted positions with repeated keys"
    )
    command(replay, environment)
    command(rollback, environment).add_argument(
        "date", type=date.fromisoformat, help="ingestion date, yyyy-mm-dd"
    )

    added = command(pack, environment)
    added.add_argument(
        "--since",
        type=date.fromisoformat,
        help="first day to look at, yyyy-mm-dd (default: all days)",
    )
    added.add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES // 2**20,
        help="size to aim at (default: %(default)s)",
    )

    added = command(stream, environment, planning)
    added.add_argument("job", choices=STREAMS)
    added.add_argument(
        "--every",
        help='interval between batches, such as "1 minute" (default: catch up and stop)',
    )
    added.add_argument(
        "--max-files",
        type=int,
        help="most input files per batch (default: all that are new)",
    )

    added = command(query)
    added.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that `queries` lists",
    )
    added.add_argument(
        "--data",
        required=True,
        help="folder of a lake, or with each input table as <name>.parquet",
    )
    added.add_argument("--output", help="new folder for the result as Parquet")
    added.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    command(queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(
        filename=options.log_file,
        format="%(asctime)s %(levelname)s %(name)s: %(message)s",
    )
    logging.getLogger(__package__).setLevel(options.log_level.upper())
    options.action(options)
