"""Tests for data quality reports, using hand-computed expected values on both sides of each threshold."""

from pytest import approx

from fleetlake.quality import expectations, losses, rejects
from tests.driving import simulate_bus_positions
from tests.samples import (
    NAN,
    at,
    body,
    make_bronze_df,
    page,
    make_api_pages_df,
    position,
    record,
    collect_rows,
    offset_to_coordinates,
    collect_sorted_values,
)


def test_stage_counts_account_for_every_row(spark):
    rows = [
        position(),
        position(),
        position("edge", latitude=-20.05, velocidade=100.0),
        position(time="2025-02-30 10:00:00"),
    ]
    rows += [
        position(latitude=-20.0501),
        position(velocidade=None),
        position(velocidade=100.01),
        position(velocidade=NAN),
    ]
    assert collect_rows(losses.stage_counts(make_bronze_df(spark, rows))) == [
        {
            "bronze_rows": 8,
            "clean_rows": 7,
            "on_grid_rows": 6,
            "off_grid_rows": 1,
            "null_speed_rows": 1,
            "speed_outlier_rows": 2,
            "valid_rows": 3,
            "duplicate_rows": 1,
            "silver_rows": 2,
        }
    ]


def test_vehicles_with_equal_reject_share_have_same_rank(spark):
    speeds_by_vehicle = {
        "a": [20.0, None],
        "b": [20.0, 20.0, 101.0, 101.0],
        "c": [100.0],
        None: [20.0],
    }
    bronze_df = make_bronze_df(
        spark,
        [
            position(vehicle, velocidade=speed)
            for vehicle, speeds in speeds_by_vehicle.items()
            for speed in speeds
        ],
    )
    scorecard = collect_sorted_values(
        losses.build_vehicle_scorecard(bronze_df),
        "id_veiculo",
        "duplicate_rows",
        "reject_share",
        "reject_rank",
    )
    assert scorecard == [
        (None, 0, 1.0, 1),
        ("a", 0, 0.5, 2),
        ("b", 1, 0.5, 2),
        ("c", 0, 0.0, 4),
    ]


def test_cleaning_impact_attributes_corrected_row_to_new_line(spark):
    rows = [position(velocidade=speed) for speed in (10.0, 200.0, NAN, None)] + [
        position(ingested=at(1), id_linha="L2")
    ]
    impact = collect_sorted_values(
        losses.measure_cleaning_impact(make_bronze_df(spark, rows)),
        "id_linha",
        "raw_rows",
        "raw_mean",
        "trusted_rows",
        "trusted_mean",
    )
    assert impact == [("L1", 4, 105.0, 0, None), ("L2", 1, 20.0, 1, 20.0)]


def test_speed_limit_sweep_deduplicates_per_limit(spark):
    rows = [
        position(velocidade=60.0),
        position(velocidade=80.01, ingested=at(1)),
        position("other", velocidade=150.0),
    ]
    sweep_df = losses.sweep_speed_limits(
        make_bronze_df(
            spark, [*rows, position(velocidade=NAN), position(velocidade=None)]
        )
    )
    assert collect_sorted_values(
        sweep_df, "max_speed", "valid_rows", "outlier_rows", "silver_rows", "mean_speed"
    ) == [
        (60, 1, 3, 1, 60.0),
        (80, 1, 3, 1, 60.0),
        (100, 2, 2, 1, 80.01),
        (120, 2, 2, 1, 80.01),
        (150, 3, 1, 2, approx(115.005)),
    ]


def test_row_is_counted_under_every_rule_it_fails(spark):
    rows = [
        position(None, "soon", latitude=None, velocidade=None),
        position("", latitude=-19.75, velocidade=100.0),
    ]
    rows += [
        position(latitude=-19.7499, velocidade=100.1),
        position(ingested=at(days=1)),
    ]
    first_day_df = expectations.count_rule_failures(make_bronze_df(spark, rows)).filter(
        "data_particao = '2025-03-17'"
    )
    assert (
        collect_sorted_values(first_day_df, "rows_checked", "rows_failed", "passed")
        == [(3, 1, False)] * 7
    )


def test_schema_drift_lists_missing_retyped_and_unknown_fields(spark):
    drifted_record = {
        name: value
        for name, value in record(velocidade="12", doors=2).items()
        if name != "direcao"
    }
    drift_df = expectations.detect_schema_drift(
        make_api_pages_df(
            spark, [page(1, body([record(), drifted_record, drifted_record]))]
        )
    ).filter("records = 2")
    assert collect_sorted_values(
        drift_df, "field_name", "json_type", "is_declared"
    ) == [
        ("direcao", "missing", True),
        ("doors", "number", False),
        ("velocidade", "string", True),
    ]


def test_invalid_gps_fixes_are_classified_by_cause(spark):
    gps_fixes = [
        (0.0, 0.0),
        (NAN, -43.95),
        (-20.099, -43.95),
        (-20.101, -43.95),
        (-43.95, -19.9),
        (19.9, -43.95),
    ]
    bronze_df = make_bronze_df(
        spark,
        [
            position(),
            *(position(latitude=lat, longitude=lon) for lat, lon in gps_fixes),
        ],
    )
    causes = dict(
        collect_sorted_values(
            rejects.summarize_quarantine_causes(bronze_df), "cause", "reports"
        )
    )
    assert causes == {
        "no_fix": 2,
        "near_box": 1,
        "far_off": 1,
        "swapped": 1,
        "wrong_sign": 1,
    }


def test_classifies_every_speed_outlier_and_confirms_real_speeding(spark):
    def make_outlier_track(vehicle, step_m, gap_s=30, neighbours_kmh=95.0):
        speeds = (neighbours_kmh, 120.0, neighbours_kmh)
        return [
            position(
                vehicle,
                at(gap_s * step),
                **offset_to_coordinates(0, step_m * step),
                velocidade=kmh
            )
            for step, kmh in enumerate(speeds)
        ]

    # At 120 km/h, a bus covers 1,000 metres in 30 seconds.
    rows = (
        make_outlier_track("speeding", 1000)
        + make_outlier_track("glitch", 200)
        + make_outlier_track("a quarter faster", 1240)
        + make_outlier_track("faster still", 1260)
    )
    rows += (
        make_outlier_track("slow neighbours", 1000, neighbours_kmh=59.0)
        + make_outlier_track("300 s", 0, 300)
        + make_outlier_track("301 s", 0, 301)
    )
    rows += [
        *make_outlier_track("corrected", 200),
        position("corrected", at(30), at(days=1)),
    ]
    assert dict(
        collect_sorted_values(
            rejects.classify_speed_outliers(make_bronze_df(spark, rows)),
            "id_veiculo",
            "verdict",
        )
    ) == {
        "speeding": "track_agrees",
        "glitch": "sensor_glitch",
        "a quarter faster": "track_agrees",
        "faster still": "unknown",
        "slow neighbours": "unknown",
        "300 s": "sensor_glitch",
        "301 s": "unknown",
        "corrected": "sensor_glitch",
    }


def test_gps_jumps_from_shared_vehicle_id_do_not_confirm_speeding(spark):
    rows = [
        row
        for bus in range(6)
        for row in simulate_bus_positions(
            "shared", [170j * bus, 170j * bus + 4000], at(5 * bus), 100
        )
    ]
    outliers = [row | {"velocidade": 120.0} for row in rows[::7]]
    verdicts = collect_sorted_values(
        rejects.classify_speed_outliers(make_bronze_df(spark, rows + outliers)),
        "verdict",
    )
    assert len(verdicts) == len(outliers) and "track_agrees" not in verdicts
