"""Test the graph operators against brute-force results, using tiles small enough that most paths span several."""

import itertools
import random

import pyarrow as pa
import pytest

from fleetlake.operators.grid_graph import (
    encode_cell_id,
    decode_cell_id,
    compute_shortest_paths,
    with_connected_component,
)
from tests.samples import collect_sorted_values


@pytest.fixture(scope="module")
def cells():
    rng = random.Random(4)
    return [
        cell
        for cell in itertools.product(range(-9, 9), repeat=2)
        if cell == (0, 0) or rng.random() < 0.45
    ]


@pytest.fixture(scope="module")
def links(cells):
    rng = random.Random(5)
    adjacent_pairs = [
        (a, b)
        for a, b in itertools.permutations(cells, 2)
        if abs(a[0] - b[0]) < 2 and abs(a[1] - b[1]) < 2
    ]
    return {pair: rng.randrange(4) for pair in adjacent_pairs if rng.random() < 0.9}


def make_cells_df(spark, cells):
    return spark.createDataFrame(
        pa.table(list(zip(*cells)), ["cell_lat", "cell_lon"])
    ).withColumn("cell", encode_cell_id())


def make_edges_df(spark, edge_costs):
    columns = list(
        zip(*((*src, *dst, cost) for (src, dst), cost in edge_costs.items()))
    )
    edges_df = spark.createDataFrame(pa.table(columns, ["a", "b", "c", "d", "cost"]))
    return edges_df.select(
        encode_cell_id("a", "b").alias("cell"),
        encode_cell_id("c", "d").alias("other"),
        "cost",
    )


@pytest.mark.parametrize("tile_bits", [1, 31])
def test_connected_components_are_labelled_by_minimum_cell(
    spark, cells, links, tile_bits
):
    expected_roots = {cell: cell for cell in cells}
    for _ in cells:
        for src, dst in links:
            expected_roots[src] = expected_roots[dst] = min(
                expected_roots[src], expected_roots[dst]
            )

    components_df = with_connected_component(
        make_cells_df(spark, cells), make_edges_df(spark, links), tile_bits
    )
    actual_df = components_df.select("*", *decode_cell_id("component", "root"))
    assert collect_sorted_values(
        actual_df, "cell_lat", "cell_lon", "root_lat", "root_lon"
    ) == [(*cell, *expected_roots[cell]) for cell in cells]


@pytest.mark.parametrize("tile_bits", [3, 31])
def test_shortest_paths_minimise_cost_then_hop_count(spark, cells, links, tile_bits):
    expected_labels = {(0, 0): (0, 0)}
    for _ in cells:
        for (src, dst), cost in links.items():
            if src in expected_labels:
                label = (expected_labels[src][0] + cost, expected_labels[src][1] + 1)
                expected_labels[dst] = min(label, expected_labels.get(dst, label))
    assert len(expected_labels) > 20

    paths_df = compute_shortest_paths(
        make_cells_df(spark, [(0, 0)]), make_edges_df(spark, links), tile_bits
    )
    actual = collect_sorted_values(
        paths_df.select("*", *decode_cell_id("cell")),
        "cell_lat",
        "cell_lon",
        "cost",
        "hops",
    )
    assert actual == sorted((*cell, *label) for cell, label in expected_labels.items())
