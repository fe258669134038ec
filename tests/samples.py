"""Builders and helpers for small test datasets. All vehicles, lines, locations and API responses are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlake import schemas
from fleetlake.functions.geo import PLANE_X, PLANE_Y

NAN = float("nan")
START_TIME = datetime(2025, 3, 17, 10, tzinfo=UTC)


def at(seconds=0, days=0):
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds, days=days)


def format_timestamp(time):
    return time.strftime("%Y-%m-%d %H:%M:%S") if isinstance(time, datetime) else time


def offset_to_coordinates(east_m=0.0, north_m=0.0):
    """Convert an offset in metres from the centre of the service area to latitude and longitude."""
    return {
        "latitude": -19.9 + north_m / PLANE_Y,
        "longitude": -43.95 + east_m / PLANE_X,
    }


def coordinates_to_offset(row):
    """Invert ``offset_to_coordinates``, returning the offset in metres as the complex number east + north * 1j."""
    return complex(
        (row["longitude"] + 43.95) * PLANE_X, (row["latitude"] + 19.9) * PLANE_Y
    )


def distance_to_path_m(point, vertices):
    """Return the minimum distance in metres from ``point`` to the polyline through ``vertices``."""
    distances = []
    for start, end in pairwise(vertices):
        fraction = (
            min(max(((point - start) / (end - start)).real, 0), 1)
            if end != start
            else 0
        )
        distances.append(abs(point - start - fraction * (end - start)))
    return min(distances)


def get_grid_cell(row):
    return math.floor(row["latitude"] / 0.01), math.floor(row["longitude"] / 0.01)


def grouped(rows, key):
    """Group rows by ``key(row)``, preserving input order."""
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def haversine_distance_m(origin, destination):
    lat1, lon1, lat2, lon2 = (
        math.radians(row[axis])
        for row in (origin, destination)
        for axis in ("latitude", "longitude")
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def position(vehicle="bus-1", time=START_TIME, ingested=START_TIME, **changes):
    """Build a valid position row, then override fields with ``changes``."""
    defaults = {
        "velocidade": 20.0,
        "direcao": 90.0,
        "id_linha": "L1",
        "nome_linha": "Centre",
    }
    return {
        "id_veiculo": vehicle,
        "timestamp_posicao": time,
        **offset_to_coordinates(),
        **defaults,
        "data_ingestao": ingested,
    } | changes


def record(**changes):
    """Build a position record in the API response format."""
    row = position(**changes)
    return {
        name: format_timestamp(row[name]) for name in row if name != "data_ingestao"
    }


def body(records, total=None):
    result = {"records": records, "total": len(records) if total is None else total}
    return json.dumps({"success": True, "result": result})


def page(page_id, text, **changes):
    """Build a stored API page row with ``text`` as the response body."""
    request = {"page_id": page_id, "poll_id": 1, "page_offset": 0, "page_limit": 50}
    return (
        request | {"fetched_at": START_TIME, "http_status": 200, "body": text} | changes
    )


def make_arrow_table(rows, schema):
    if schema == schemas.RAW_POSITION:
        rows = [
            row | {"timestamp_posicao": format_timestamp(row["timestamp_posicao"])}
            for row in rows
        ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bronze_df(spark, rows):
    return make_df(spark, rows, schemas.RAW_POSITION)


def make_silver_df(spark, rows):
    return make_df(spark, rows, schemas.POSITION)


def make_api_pages_df(spark, rows):
    return make_df(spark, rows, schemas.API_PAGE)


def collect_rows(df, *sort_columns):
    """Collect a DataFrame as a list of dictionaries, with timestamps in UTC."""
    return (df.orderBy(*sort_columns) if sort_columns else df).toArrow().to_pylist()


def collect_sorted_values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns), *columns)]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def list_data_files(table):
    """Return the relative paths of a table's Parquet files. The paths change whenever the files are rewritten."""
    return {
        str(path.relative_to(table.path))
        for path in Path(table.path).rglob("*.parquet")
    }
