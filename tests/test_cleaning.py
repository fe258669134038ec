from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.config import QualityRules, ServiceAreaBounds
from fleetlake.operators import cleaning
from tests.compare import assert_same_rows
from tests.samples import (
    NAN,
    START_TIME,
    make_bronze_df,
    position,
    collect_rows,
    make_silver_df,
    collect_sorted_values,
)

# Synthetic timestamps, deliberately malformed.
MALFORMED_TIMESTAMPS = [
    "",
    "2025-03-17T10:00:00",
    "2025/03/17 10:00:00",
    "2025-03-17 10:00",
    "2025-03-17 10:00:00.5",
    "2025-03-17 10:00:00Z",
    " 2025-03-17 10:00:00",
    "2025-03-17 10:00:00\n",
    "2025-3-17 10:00:00",
    "2025-02-29 10:00:00",
    "2025-03-17 24:00:00",
    "2025-03-17 23:59:60",
    "0000-01-01 00:00:00",
    "\u0662025-03-17 10:00:00",
]

ROUTE_CASES = [
    ({}, "valid"),
    ({"id_veiculo": ""}, "valid"),
    (
        {"direcao": None, "id_linha": None, "nome_linha": None, "data_ingestao": None},
        "valid",
    ),
    ({"latitude": -20.05, "longitude": -44.05}, "valid"),
    ({"latitude": -19.75, "longitude": -43.85}, "valid"),
    ({"velocidade": 100.0}, "valid"),
    ({"velocidade": -5.0}, "valid"),
    *(
        ({name: None}, "incomplete")
        for name in ("id_veiculo", "timestamp_posicao", "latitude", "longitude")
    ),
    *(({"timestamp_posicao": text}, "incomplete") for text in MALFORMED_TIMESTAMPS),
    *(({"latitude": value}, "off_grid") for value in (-20.050001, -19.749999, NAN)),
    *(({"longitude": value}, "off_grid") for value in (-44.050001, -43.849999, NAN)),
    ({"latitude": 0.0, "velocidade": None}, "off_grid"),
    ({"latitude": 0.0, "velocidade": 500.0}, "off_grid"),
    ({"velocidade": None}, "null_speed"),
    ({"velocidade": 100.01}, "speed_outlier"),
    ({"velocidade": NAN}, "speed_outlier"),
]


@pytest.fixture(scope="module")
def bronze(spark, tmp_path_factory):
    """Write each routing case to its own Parquet file and read them back, so filters also exercise predicate pushdown."""
    path = str(tmp_path_factory.mktemp("cases") / "bronze")
    rows = [
        position(**overrides) | {"nome_linha": route}
        for overrides, route in ROUTE_CASES
    ]
    make_bronze_df(spark, rows).write.option("maxRecordsPerFile", 1).parquet(path)
    return spark.read.parquet(path)


def expected_routes(*routes):
    return sorted(route for _, route in ROUTE_CASES if route in routes)


def test_assigns_first_matching_route_to_each_row(bronze):
    routes = collect_sorted_values(
        cleaning.assign_routes(bronze), "nome_linha", "route"
    )
    assert routes == sorted((route, route) for _, route in ROUTE_CASES)


def test_filters_match_assigned_routes(bronze):
    cleaned_df = cleaning.clean_positions(bronze)
    in_bounds_df, out_of_bounds_df = cleaning.split_by_bounding_box(cleaned_df)
    valid_df, outliers_df = cleaning.split_by_speed(in_bounds_df)
    assert collect_sorted_values(out_of_bounds_df, "nome_linha") == expected_routes(
        "off_grid"
    )
    assert collect_sorted_values(in_bounds_df, "nome_linha") == expected_routes(
        "valid", "null_speed", "speed_outlier"
    )
    assert collect_sorted_values(outliers_df, "nome_linha") == expected_routes(
        "speed_outlier"
    )
    assert collect_sorted_values(valid_df, "nome_linha") == expected_routes("valid")
    assert collect_sorted_values(
        cleaning.get_rejected_positions(bronze), "route"
    ) == expected_routes("off_grid", "speed_outlier")


def test_cleaning_is_idempotent(bronze):
    cleaned_df = cleaning.clean_positions(bronze)
    assert_same_rows(cleaning.clean_positions(cleaned_df), cleaned_df)


def test_quality_rules_are_configurable(spark):
    rows = [
        position("fast", velocidade=110.0),
        position("south", latitude=-20.5),
        position("north", latitude=-19.8),
    ]
    rules = QualityRules(
        ServiceAreaBounds(lat_min=-21.0, lat_max=-19.85), max_speed=110.0
    )
    assert collect_sorted_values(
        cleaning.valid_positions(make_bronze_df(spark, rows), rules), "id_veiculo"
    ) == ["fast", "south"]


@pytest.mark.parametrize("time_zone", ["UTC", "America/Sao_Paulo"])
def test_parses_timestamps_as_utc_regardless_of_session_time_zone(
    spark, setting, time_zone
):
    setting("spark.sql.session.timeZone", time_zone)
    # The second timestamp falls in a daylight saving time gap in Sao Paulo.
    timestamp_strings = [
        "1969-12-31 23:59:59",
        "2018-11-04 00:30:00",
        "2024-02-29 00:00:00",
        "9999-12-31 23:59:59",
    ]
    cleaned_df = cleaning.clean_positions(
        make_bronze_df(spark, [position(time=text) for text in timestamp_strings])
    )
    assert collect_sorted_values(cleaned_df, "timestamp_posicao") == [
        datetime.fromisoformat(text).replace(tzinfo=UTC) for text in timestamp_strings
    ]


def test_accepts_string_timestamp_and_timestamp_ntz_types(spark):
    string_df = make_bronze_df(spark, [position()])
    timestamp_ntz_df = string_df.withColumn(
        "timestamp_posicao", F.col("timestamp_posicao").cast("timestamp_ntz")
    )
    for input_df in (string_df, timestamp_ntz_df, make_silver_df(spark, [position()])):
        assert collect_rows(cleaning.clean_positions(input_df)) == [position()]


def test_declared_schema_is_enforced(spark):
    raw_df = spark.sql(
        "SELECT 7 AS id_veiculo, '2025-03-17 10:00:00' AS timestamp_posicao, '-19.9' AS latitude,"
        " -44 AS longitude, 'n/d' AS velocidade, 'surplus' AS unknown"
    )
    typed_df = cleaning.apply_position_schema(raw_df)
    assert typed_df.schema.simpleString() == schemas.POSITION.simpleString()
    expected_values = {
        "id_veiculo": "7",
        "timestamp_posicao": START_TIME,
        "latitude": -19.9,
        "longitude": -44.0,
    }
    assert collect_rows(typed_df) == [
        dict.fromkeys(schemas.POSITION_COLUMNS) | expected_values
    ]
