"""Configure and start the streaming jobs against an environment's tables.

Spark's file source treats every new file as new rows, so jobs read only append-only tables:
the saved pages, Bronze, and the distinct reports.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlake.config import Settings
from fleetlake.sources.lake import Lake
from fleetlake.streaming import alerts, layers, live
from fleetlake.streaming.runner import read_file_stream, start

# Stream name -> (source table, job function, job parameter names).
STREAMS = {
    "bronze": ("pages", layers.pages_to_bronze, ()),
    "silver": ("bronze", layers.bronze_to_silver, ("rules",)),
    "gold": ("bronze", layers.bronze_to_gold, ("rules", "grid_size")),
    "distinct-reports": ("bronze", live.drop_redeliveries, ("rules",)),
    "last-positions": ("bronze", live.last_positions, ("rules",)),
    "sessions": ("bronze", live.duty_sessions, ("rules",)),
    "reject-alerts": ("bronze", alerts.reject_alerts, ("rules",)),
    "zone-windows": ("distinct_reports", live.zone_speed_windows, ("grid_size",)),
    "silent-trips": ("distinct_reports", alerts.silent_trips, ("timetable",)),
}


def start_stream(
    name: str,
    lake: Lake,
    settings: Settings,
    every: str | None = None,
    max_files: int | None = None,
    timetable: DataFrame | None = None,
) -> StreamingQuery:
    """Start one of the ``STREAMS``, or resume it from its checkpoint in the lake."""
    source_name, job, param_names = STREAMS[name]
    if "timetable" in param_names and timetable is None:
        raise ValueError(f"the {name} job needs a timetable")
    param_values = {
        "rules": settings.rules,
        "grid_size": settings.grid_size,
        "timetable": timetable,
    }
    source_table = getattr(lake, source_name)
    file_schema = StructType(
        [
            field
            for field in source_table.schema
            if field.name != source_table.partition_by
        ]
    )
    stream_df = read_file_stream(
        lake.spark, source_table.folder.create().path, file_schema, max_files
    )
    writer = job(
        stream_df, lake, **{param: param_values[param] for param in param_names}
    )
    return start(writer, f"{lake.roots.bronze}/checkpoints/{name}", every)
