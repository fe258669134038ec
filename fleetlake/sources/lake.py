"""Table definitions for one environment: locations, schemas and partitioning."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fleetlake import schemas
from fleetlake.config import StorageRoots
from fleetlake.sources.folders import Folder
from fleetlake.sources.table import Table
from fleetlake.sources.workspace import new_scratch_path

# Rejected rows are not deduplicated, so they cannot be merged by key. ``load_id`` identifies the source Bronze file.
_REJECT_SCHEMA = (
    StructType(list(schemas.POSITION))
    .add("load_id", "string")
    .add("data_particao", "date")
)
_REPORT_SCHEMA = StructType(
    [field for field in schemas.SILVER if field.name != "data_ingestao"]
)
_ZONE_TOTALS_DDL = (
    "cell_lat bigint, cell_lon bigint, speed_total decimal(26,0), speeds bigint, top_speed double,"
    " least_speed double, reports bigint, data_posicao date"
)


def _table_property(
    layer: str,
    name: str,
    schema: StructType | str,
    partition_by: str | None = None,
    compact: bool = False,
) -> property:
    def get_table(lake: Lake) -> Table:
        return Table(
            lake.spark,
            f"{getattr(lake.roots, layer)}/{name}",
            schema,
            partition_by,
            compact,
        )

    return property(get_table)


def _progress_property(layer: str, name: str) -> property:
    return property(
        lambda lake: Folder(lake.spark, f"{getattr(lake.roots, layer)}/{name}")
    )


class Lake:
    """The Bronze, Silver and Gold tables under a set of storage roots."""

    def __init__(self, spark: SparkSession, roots: StorageRoots) -> None:
        self.spark = spark
        self.roots = roots

    @classmethod
    def at(cls, spark: SparkSession, base_path: str) -> Lake:
        """Return a lake with all three layers under ``base_path``."""
        return cls(spark, StorageRoots().under(base_path))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return a new, empty lake in the cluster's shared scratch folder."""
        return cls.at(spark, new_scratch_path(spark, "lake"))

    # Bronze: raw data, append-only.
    pages = _table_property("bronze", "api_pages", schemas.SAVED_PAGE, "fetch_date")
    bronze = _table_property("bronze", "positions", schemas.BRONZE, "data_particao")
    bronze_progress = _progress_property("bronze", "progress")

    # Silver: one validated row per vehicle and timestamp, plus tables of rejected rows.
    silver = _table_property(
        "silver", "positions", schemas.SILVER, "data_posicao", compact=True
    )
    quarantine = _table_property(
        "silver", "quarantine", _REJECT_SCHEMA, "data_particao", compact=True
    )
    speed_outliers = _table_property(
        "silver", "speed_outliers", _REJECT_SCHEMA, "data_particao", compact=True
    )
    load_counts = _table_property(
        "silver",
        "load_counts",
        "load_id string, incomplete_rows bigint, off_grid_rows bigint, null_speed_rows bigint,"
        " speed_outlier_rows bigint, valid_rows bigint, data_particao date",
        "data_particao",
        compact=True,
    )
    silver_progress = _progress_property("silver", "progress")
    backfill_ledger = _table_property(
        "silver",
        "backfill_ledger",
        "data_particao date, rows_read bigint, rows_valid bigint, keys_inserted bigint,"
        " keys_replaced bigint, silver_rows bigint, finished boolean",
    )

    # Gold: published aggregates and fact tables.
    speed_by_zone = _table_property(
        "gold",
        "speed_by_zone",
        "zone_lat double, zone_lon double, velocidade_media double, velocidade_max double,"
        " velocidade_min double, total_registros bigint",
    )
    speed_by_line_day = _table_property(
        "gold",
        "speed_by_line_day",
        "id_linha string, nome_linha string, data_posicao string, velocidade_media double,"
        " total_registros bigint, total_veiculos bigint",
        "data_posicao",
        compact=True,
    )
    vehicle_daily_stats = _table_property(
        "gold",
        "vehicle_daily_stats",
        "id_veiculo string, data_posicao string, velocidade_media double, total_registros bigint,"
        " total_linhas bigint, velocidade_max double",
        "data_posicao",
        compact=True,
    )
    zone_day_totals = _table_property(
        "gold", "zone_day_totals", _ZONE_TOTALS_DDL, "data_posicao", compact=True
    )
    lead_time = _table_property(
        "gold",
        "lead_time",
        "id_veiculo string, id_linha string, data_posicao string, first_at timestamp, last_at timestamp,"
        " lead_time_s bigint, positions bigint",
        "data_posicao",
        compact=True,
    )
    daily_distance = _table_property(
        "gold",
        "daily_distance",
        "id_veiculo string, data_posicao string, positions bigint, distance_km double, plausible_km double",
        "data_posicao",
        compact=True,
    )
    activity_hours = _table_property(
        "gold",
        "activity_hours",
        "id_veiculo string, data_posicao string, active_hours bigint, moving_hours bigint,"
        " longest_streak_hours bigint",
        "data_posicao",
        compact=True,
    )
    punctuality = _table_property(
        "gold",
        "punctuality",
        "id_veiculo string, id_linha string, service_day date, planned_calls bigint, observed_calls bigint,"
        " early_calls bigint, on_time_calls bigint, late_calls bigint, mean_delay_s double",
        "service_day",
        compact=True,
    )
    fleet_sketches = _table_property(
        "gold",
        "fleet_sketches",
        "cell_lat bigint, cell_lon bigint, data_posicao date, reports bigint, vehicles binary",
        "data_posicao",
        compact=True,
    )
    gold_progress = _progress_property("gold", "progress")
    facts_progress = _progress_property("gold", "facts_progress")
    punctuality_progress = _progress_property("gold", "punctuality_progress")

    # Gold tables maintained by streaming jobs.
    shift_hours = _table_property(
        "gold",
        "shift_hours",
        "id_veiculo string, id_linha string, nome_linha string, hour bigint, speed_total decimal(26,0), speeds bigint,"
        " top_speed double, reports bigint, data_posicao date",
        "data_posicao",
        compact=True,
    )
    zone_hours = _table_property(
        "gold",
        "zone_hours",
        f"hour bigint, {_ZONE_TOTALS_DDL}",
        "data_posicao",
        compact=True,
    )
    distinct_reports = _table_property(
        "gold", "distinct_reports", _REPORT_SCHEMA, "data_posicao", compact=True
    )
    last_positions = _table_property(
        "gold",
        "last_positions",
        StructType(list(schemas.POSITION)).add("valid_reports", "long"),
    )
    zone_speed_windows = _table_property(
        "gold",
        "zone_speed_windows",
        "window_start timestamp, window_end timestamp, cell_lat bigint, cell_lon bigint, reports bigint,"
        " mean_speed double, min_speed double, max_speed double, day date",
        "day",
        compact=True,
    )
    daily_spells = _table_property(
        "gold",
        "daily_spells",
        "id_veiculo string, started_at timestamp, ended_at timestamp, reports bigint, top_speed double, day date",
        "day",
        compact=True,
    )
    reject_alerts = _table_property(
        "gold",
        "reject_alerts",
        "window_start timestamp, id_linha string, reports bigint, rejected bigint, reject_share double,"
        " raised boolean, day date",
        "day",
        compact=True,
    )
    confirmed_trips = _table_property(
        "gold", "confirmed_trips", "trip_id bigint, day date", "day", compact=True
    )
    silent_trips = _table_property(
        "gold",
        "silent_trips",
        "trip_id bigint, id_linha string, id_veiculo string, planned_at timestamp, reason string, day date",
        "day",
        compact=True,
    )
