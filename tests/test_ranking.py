import math
import random
from fractions import Fraction

import pyarrow as pa
import pytest

from fleetlake.operators.ranking import compute_exact_quantiles, with_descending_rank
from tests.samples import collect_sorted_values

QUANTILES = {"p07": 0.07, "p50": 0.5, "p85": 0.85, "top": 1.0}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    return {
        None: [rng.uniform(-1e9, 1e9) for _ in range(100)],
        "crowded": [10 + rng.random() / 1000 for _ in range(500)],
        "one": [4.0],
        "ties": [float(rng.randrange(-2, 3)) for _ in range(60)],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


@pytest.mark.parametrize("few_values", [False, True])
def test_exact_quantiles_match_nearest_rank_values(rows, groups, few_values):
    def compute_expected_quantiles(values):
        return [
            sorted(values)[math.ceil(Fraction(str(probability)) * len(values)) - 1]
            for probability in QUANTILES.values()
        ]

    actual_df = compute_exact_quantiles(rows, ["key"], "value", QUANTILES, few_values)
    expected = [
        (key, len(values), *compute_expected_quantiles(values))
        for key, values in groups.items()
    ]
    assert collect_sorted_values(actual_df, "key", "group_rows", *QUANTILES) == expected


def test_equal_values_share_a_rank(rows, groups):
    values = sorted(sum(groups.values(), []))
    expected = [(value, 1 + sum(other > value for other in values)) for value in values]
    assert (
        collect_sorted_values(
            with_descending_rank(rows, "value", "rank"), "value", "rank"
        )
        == expected
    )
