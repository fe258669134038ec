"""Connected components and shortest paths on graphs whose nodes are grid cells.

Edges connect nearby cells, so the graph is partitioned into square tiles. Each task solves one tile, whose
size is bounded by its area, and only results that cross tile boundaries are propagated. This takes a few
iterations, whereas cell-to-cell message passing would take one per hop of the longest path.
"""

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, as_column
from fleetlake.sources.workspace import materialize

# A tile has 2**TILE_BITS cells on each side.
TILE_BITS = 8
_TILE_GROWTH_BITS = 4

_AXIS_BITS = 31
_AXIS_ORIGIN = 2 ** (_AXIS_BITS - 1)


def encode_cell_id(
    cell_lat: ColumnOrName = "cell_lat", cell_lon: ColumnOrName = "cell_lon"
) -> Column:
    """Encode a cell as a single bigint that sorts by latitude index and then by longitude index."""
    row, column = (
        as_column(index).cast("long") + _AXIS_ORIGIN for index in (cell_lat, cell_lon)
    )
    return F.shiftleft(row, _AXIS_BITS) + column


def decode_cell_id(cell_col: str, prefix: str = "cell") -> list[Column]:
    """Decode an ID from ``encode_cell_id`` into ``<prefix>_lat`` and ``<prefix>_lon`` columns."""
    return [
        (F.shiftright(cell_col, _AXIS_BITS) - _AXIS_ORIGIN).alias(f"{prefix}_lat"),
        (F.col(cell_col).bitwiseAND(2**_AXIS_BITS - 1) - _AXIS_ORIGIN).alias(
            f"{prefix}_lon"
        ),
    ]


def _tile_id(cell_col: str, tile_bits: int) -> Column:
    offset_mask = 2 ** min(tile_bits, _AXIS_BITS) - 1
    return F.col(cell_col).bitwiseAND(~(offset_mask << _AXIS_BITS | offset_mask))


def _find_tile_components(links: pd.DataFrame) -> pd.DataFrame:
    """Map each cell in one tile's edges to the smallest cell ID in its connected component."""
    cells, endpoints = np.unique(
        np.concatenate([links["cell"], links["other"]]), return_inverse=True
    )
    left, right = np.split(endpoints, 2)
    root = np.arange(len(cells))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"member": cells, "root": cells[root]})


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("member", column), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def with_connected_component(
    df: DataFrame, links: DataFrame, tile_bits: int = TILE_BITS
) -> DataFrame:
    """Add ``component``: the smallest cell ID reachable from the row's ``cell`` over ``links`` (cell, other).

    Each iteration contracts every component within a tile to a single cell. The remaining edges cross tile
    boundaries, and are few enough for the next iteration to use tiles sixteen times as wide.
    """
    df = df.withColumn("component", F.col("cell"))
    links = materialize(links.select("cell", "other"))
    while not links.isEmpty():
        in_same_tile = _tile_id("cell", tile_bits) == _tile_id("other", tile_bits)
        tiles = links.where(in_same_tile).groupBy(_tile_id("cell", tile_bits))
        roots = materialize(
            tiles.applyInPandas(_find_tile_components, "member bigint, root bigint")
        )
        df = _relabel(df, "component", roots)
        cross_tile_links = links.where(~in_same_tile)
        if cross_tile_links.isEmpty():
            break
        links = materialize(
            _relabel(
                _relabel(cross_tile_links, "cell", roots), "other", roots
            ).distinct()
        )
        tile_bits += _TILE_GROWTH_BITS
    return df


def _relax_tile(known: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm on the edges that start in one tile and return the improved (cost, hops) labels."""
    adjacency = defaultdict(list)
    for cell, neighbour, cost in zip(links["cell"], links["other"], links["link_cost"]):
        adjacency[cell].append((neighbour, cost))
    initial = dict(zip(known["cell"], zip(known["cost"], known["hops"])))
    best = dict(initial)
    queue = sorted((*initial[cell], cell) for cell in known["cell"][known["pending"]])
    while queue:
        cost, hops, cell = heapq.heappop(queue)
        if (cost, hops) != best[cell]:
            continue
        for neighbour, link_cost in adjacency[cell]:
            label = (cost + link_cost, hops + 1)
            if neighbour not in best or label < best[neighbour]:
                best[neighbour] = label
                heapq.heappush(queue, (*label, neighbour))
    improved = [
        (cell, *label, known["tile"][0])
        for cell, label in best.items()
        if initial.get(cell) != label
    ]
    return pd.DataFrame(
        improved, columns=["cell", "cost", "hops", "tile"], dtype="int64"
    )


def compute_shortest_paths(
    origins: DataFrame, links: DataFrame, tile_bits: int = TILE_BITS
) -> DataFrame:
    """Return ``cost`` and ``hops`` for each ``cell`` reachable from ``origins`` over ``links`` (cell, other, cost).

    Costs are non-negative integers; ``hops`` is the minimum edge count among the lowest-cost paths. A cell is
    pending when another tile has improved its label and its own tile has not yet relaxed its outgoing edges.
    """
    links = materialize(
        links.select(
            "cell",
            "other",
            F.col("cost").alias("link_cost"),
            _tile_id("cell", tile_bits).alias("tile"),
        )
    )
    zero = F.lit(0).cast("long")
    known = materialize(
        origins.select(
            "cell", zero.alias("cost"), zero.alias("hops"), F.lit(True).alias("pending")
        )
    )
    while not known.where("pending").isEmpty():
        improved = (
            known.withColumn("tile", _tile_id("cell", tile_bits))
            .groupBy("tile")
            .cogroup(links.groupBy("tile"))
            .applyInPandas(
                _relax_tile, "cell bigint, cost bigint, hops bigint, tile bigint"
            )
            .select(
                "cell",
                "cost",
                "hops",
                (F.col("tile") != _tile_id("cell", tile_bits)).alias("pending"),
            )
        )
        labels = known.withColumn("pending", F.lit(False)).unionByName(improved)
        best = F.min(F.struct("cost", "hops", "pending")).alias("best")
        known = materialize(labels.groupBy("cell").agg(best).select("cell", "best.*"))
    return known.drop("pending")
