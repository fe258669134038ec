"""Readers for the input tables in a data directory.

A data directory stores each input table as ``<name>.parquet``. A lake's root directory also works, so every report
can run on the tables that the scheduled job maintains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake import schemas
from fleetlake.sources.lake import Lake
from fleetlake.sources.pages import repartition_pages_if_needed
from fleetlake.sources.table import Table


def _resolve_input_path(table: Table, fallback_path: str) -> str:
    return table.path if table.folder.exists() else fallback_path


def bronze_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the raw Bronze positions in ``data_dir``."""
    return _resolve_input_path(
        Lake.at(spark, data_dir).bronze, f"{data_dir}/bronze_positions.parquet"
    )


def silver_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the validated Silver positions in ``data_dir``."""
    return _resolve_input_path(
        Lake.at(spark, data_dir).silver, f"{data_dir}/silver_history.parquet"
    )


def pages_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the saved position API responses in ``data_dir``."""
    return _resolve_input_path(
        Lake.at(spark, data_dir).pages, f"{data_dir}/api_pages.parquet"
    )


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet table. The table must exist."""
    return spark.read.schema(schema).parquet(path).to(schema)


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw positions with the schema inferred from the files; the time column may be a string or a timestamp."""
    return spark.read.parquet(bronze_path(spark, data_dir))


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validated positions written by earlier runs. The result may contain duplicate keys."""
    return read_with_schema(spark, silver_path(spark, data_dir), schemas.POSITION)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved position API responses, one row per request."""
    return repartition_pages_if_needed(
        read_with_schema(spark, pages_path(spark, data_dir), schemas.API_PAGE)
    )


def read_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each trip's planned calls at its timing stops."""
    return read_with_schema(spark, f"{data_dir}/timetable.parquet", schemas.TIMETABLE)


def read_bus_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stops and their coordinates."""
    return read_with_schema(spark, f"{data_dir}/bus_stops.parquet", schemas.BUS_STOP)


def read_line_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stop sequence of each line."""
    return read_with_schema(spark, f"{data_dir}/line_stops.parquet", schemas.LINE_STOP)
