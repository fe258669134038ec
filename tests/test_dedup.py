import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake import schemas
from fleetlake.operators.dedup import keep_latest, get_latest_positions
from tests.awkward_tables import generate_edge_case_tables
from tests.compare import assert_same_rows
from tests.samples import (
    NAN,
    make_arrow_table,
    at,
    position,
    make_silver_df,
    collect_sorted_values,
)

deliveries = st.builds(
    position,
    vehicle=st.sampled_from(["a", "A", None]),
    ingested=st.sampled_from([at(0), at(0.000001), None]),
    velocidade=st.sampled_from([1.0, 2.0, NAN, None]),
    nome_linha=st.sampled_from(["", "\uff36", "\U0001f68c", None]),
)


def precedence(row):
    def sort_key(value):
        return (
            (0,)
            if value is None
            else (2,) if isinstance(value, float) and math.isnan(value) else (1, value)
        )

    return [sort_key(row[name]) for name in ("data_ingestao", *schemas.POSITION_VALUES)]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    first=st.lists(deliveries, min_size=5, max_size=20),
    second=st.lists(deliveries, max_size=20),
)
def test_batch_and_incremental_deduplication_keep_same_rows(spark, first, second):
    latest_by_vehicle = {
        row["id_veiculo"]: row for row in sorted(first + second, key=precedence)
    }
    expected = make_arrow_table(list(latest_by_vehicle.values()), schemas.POSITION)
    assert_same_rows(keep_latest(make_silver_df(spark, first + second)), expected)
    assert_same_rows(
        keep_latest(
            make_silver_df(spark, second).union(
                keep_latest(make_silver_df(spark, first))
            )
        ),
        expected,
    )


def test_keep_latest_accepts_custom_keys_and_orders_by_ingestion_time(spark):
    rows = [
        position(time=at(60), ingested=at(70)),
        position(time=at(0), ingested=at(80)),
        position(id_linha=None),
    ]
    latest_df = keep_latest(make_silver_df(spark, rows), ["id_veiculo", "id_linha"])
    assert collect_sorted_values(latest_df, "id_linha", "data_ingestao") == [
        (None, at(0)),
        ("L1", at(80)),
    ]


@pytest.mark.parametrize("columns", [(), ("latitude",), ("id_linha", "velocidade")])
def test_deduplicating_column_subset_matches_full_deduplication(spark, columns):
    history_df = make_silver_df(spark, generate_edge_case_tables()["silver_history"])
    assert_same_rows(
        get_latest_positions(history_df, *columns),
        keep_latest(history_df).select(*schemas.POSITION_KEY, *columns),
    )
