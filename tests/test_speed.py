import random
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from fleetlake.functions.speed import (
    mean_speed_from_total,
    mean_speed,
    speed_total,
    round_speed,
)
from tests.samples import collect_sorted_values


def round_half_up(value, places):
    return value.quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def exact_mean(speeds):
    return float(
        round_half_up(
            sum(round_half_up(Decimal(repr(speed)), 6) for speed in speeds)
            / len(speeds),
            2,
        )
    )


def test_mean_speed_is_exact_and_rounds_half_away_from_zero(spark):
    rng = random.Random(0)
    groups = [
        [6.55, 12.30],
        [-6.55, -12.30],
        [1.005],
        [0.0049995],
        [0.0049994],
        [-0.004],
        [-9e11, 100.0],
    ]
    groups += [
        [round(rng.uniform(-5, 100), rng.choice([1, 2, 7])) for _ in range(4)]
        for _ in range(500)
    ]
    rows = [
        {"group": group_id, "velocidade": speed}
        for group_id, group in enumerate(groups)
        for speed in group
    ]
    speeds_df = spark.createDataFrame(pa.Table.from_pylist(rows))

    means_df = speeds_df.groupBy("group").agg(
        mean_speed().alias("mean"), round_speed(F.max("velocidade")).alias("top")
    )
    expected = [
        (group_id, exact_mean(group), exact_mean([max(group)]))
        for group_id, group in enumerate(groups)
    ]
    assert collect_sorted_values(means_df, "group", "mean", "top") == expected
    assert expected[0][1] == 9.43

    totals_df = speeds_df.groupBy("group").agg(
        speed_total().alias("total"), F.count("*").alias("rows")
    )
    assert totals_df.agg(mean_speed_from_total(F.sum("total"), F.sum("rows"))).first()[
        0
    ] == exact_mean(sum(groups, []))


def test_mean_speed_does_not_overflow_for_large_group(spark):
    row_count = 10**13
    total = F.lit(Decimal(row_count * 99_995_000)).cast("decimal(26,0)")
    assert (
        spark.range(1).select(mean_speed_from_total(total, F.lit(row_count))).first()[0]
        == 100.0
    )
