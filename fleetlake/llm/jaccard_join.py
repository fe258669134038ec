"""Clusters near-duplicate documents with an exact Jaccard self-join on word shingles.

1. Deduplicate identical texts into a single node.
2. Count the parts of all parity sketches and use each node's rarest parts as its signatures (``parity_sketch``).
3. Join nodes on their signatures. Instead of generating pairs, assign each node to the candidate group of the smallest
   node with that signature, the *leader*. Any two similar nodes share at least one group.
4. Verify each group in a task: filter by Hamming distance, then compare the shingle sets. Pairs that are already
   connected are skipped, so a group of near-duplicates costs about one comparison per member.
5. Compute connected components over the verified edges.

Groups too large for one task are split into *tiles*. Each node is first assigned to two random tiles, which is enough
to connect a large cluster of near-duplicates. Nodes outside the largest component are then compared with all others,
tile by tile, so no edge is missed. Only that last step can be quadratic, and only when many texts share about
three quarters of their shingles but still fall below the similarity threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm import parcels
from fleetlake.llm.arrays import sizes_to_offsets, list_array
from fleetlake.llm.components import connected_components
from fleetlake.llm.frames import (
    Materializer,
    explode_range,
    interim_tables,
    null_to_empty,
    stored,
    total_text_bytes,
    temp_column_name,
)
from fleetlake.llm.parity_sketch import ShingleSets

# About 25 counters per sketch part, so hash collisions rarely make a unique part look shared.
_COUNTERS_PER_BYTE = 3
# Fixed weight added to each text's shingle count; bounds the number of tiny texts per tile.
_TEXT_OVERHEAD_WEIGHT = 128
_MIN_TILE_WEIGHT = 2**16


@dataclass(frozen=True)
class JoinSettings:
    """Join parameters. ``min_percent`` is the Jaccard threshold; block and tile sizes only affect partitioning."""

    shingle_words: int = 5
    min_percent: int = 80
    block_bytes: int = parcels.BLOCK_BYTES
    tile_shingles: int = 2**19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must lie above 50 and up to 100 percent"
            )

    def sets_of(self, table: pa.Table) -> ShingleSets:
        """Build shingle sets from the table's ``text`` column."""
        return ShingleSets(table["text"], self.shingle_words, self.min_percent)


def _text_digest() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def _compute_doc_digests(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), _text_digest().alias("digest")
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    texts = docs.groupBy(null_to_empty("text").alias("text")).agg(
        F.min(F.col("doc_id").cast("long")).alias("first_doc")
    )
    return texts.withColumn("node", F.monotonically_increasing_id())


def _compute_node_signatures(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each text's shingle count and potentially shared signatures. ``text`` is null for nodes with none."""
    total_bytes = total_text_bytes(texts)

    def counter_indices(keys: np.ndarray) -> np.ndarray:
        return (keys % (_COUNTERS_PER_BYTE * total_bytes + 1)).view(np.int64)

    def count_parts(block: pa.Table) -> pa.Table:
        return parcels.build_counter_messages(
            block, counter_indices(settings.sets_of(block).parts().keys)
        )

    def compute_signatures(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_sets = settings.sets_of(block)
        parts = shingle_sets.parts()
        text_indices, keys = parts.signatures(
            parcels.lookup_merged_counts(counter_indices(parts.keys), responses)
        )
        counts = np.bincount(text_indices, minlength=len(block))
        return pa.table(
            {
                **{name: block[name] for name in ("node", "first_doc", "digest")},
                "n_shingles": shingle_sets.sizes,
                "signatures": list_array(keys.view(np.int64), sizes_to_offsets(counts)),
                "text": pc.if_else(counts > 0, block["text"], None),
            }
        )

    texts = texts.withColumn("digest", _text_digest())
    blocks = parcels.partition_into_blocks(
        texts, F.xxhash64("node"), total_bytes, settings.block_bytes
    ).groupBy("block")
    counts = parcels.merge_counts(
        blocks.applyInArrow(count_parts, parcels.MESSAGE_SCHEMA)
    )
    schema = "node long, first_doc long, digest binary, n_shingles long, signatures array<long>, text string"
    return blocks.cogroup(counts.groupBy("block")).applyInArrow(
        compute_signatures, schema
    )


def _with_group_weight(groups: DataFrame) -> DataFrame:
    return groups.drop("crowd").join(
        groups.groupBy("leader").agg(F.sum("weight").alias("crowd")), "leader"
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return each group's nodes, leader included, with their ``weight`` and the group's total weight (``crowd``)."""
    weight = (F.col("n_shingles") + _TEXT_OVERHEAD_WEIGHT).alias("weight")
    signatures = nodes.select(
        "node", weight, F.explode("signatures").alias("signature")
    )
    leaders = signatures.groupBy("signature").agg(
        F.min("node").alias("leader"), F.count("*").alias("holders")
    )
    groups = (
        signatures.join(leaders.filter("holders > 1"), "signature")
        .select("leader", "node", "weight")
        .distinct()
    )
    return _with_group_weight(groups)


def _max_tile_weight(groups: DataFrame, settings: JoinSettings) -> int:
    """Return a tile weight limit that fits in memory and is not far above the average load per task."""
    num_tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight_per_task = (groups.agg(F.sum("weight")).first()[0] or 0) // num_tasks
    return min(settings.tile_shingles, max(2 * weight_per_task, _MIN_TILE_WEIGHT))


def _tile_count(tile_weight: int) -> Column:
    return F.ceil(F.col("crowd") / tile_weight)


def _random_tile(num_tiles: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("leader", "node", F.lit(seed)), num_tiles)


def _assign_initial_tiles(groups: DataFrame) -> DataFrame:
    """Use one tile for a group that fits; otherwise double its tile count and assign each node to two random tiles."""
    num_tiles = F.when(F.col("tiles") > 1, 2 * F.col("tiles")).otherwise(1)
    tile = F.explode(
        F.array_distinct(
            F.array(_random_tile(num_tiles, 1), _random_tile(num_tiles, 2))
        )
    )
    return groups.withColumn("tile", tile).selectExpr(
        "leader", "tile", "node", "node AS root", "true AS asks"
    )


def _assign_remaining_tiles(
    split_groups: DataFrame,
    components: DataFrame,
    tile_weight: int,
    materialize: Materializer,
) -> DataFrame:
    """Assign tiles so each node outside its group's largest component is compared with the rest of the group."""
    members = materialize(
        split_groups.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_sizes = members.groupBy("leader", "root").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    probes = members.join(largest, ["leader", "root"], "anti")
    probes = materialize(
        _with_group_weight(probes).withColumn(
            "outsider_tiles", _tile_count(tile_weight)
        )
    )
    targets = members.join(
        probes.select("leader", "outsider_tiles").distinct(), "leader"
    )

    def assign_tiles(
        df: DataFrame, row: Column, column: Column, is_probe: bool
    ) -> DataFrame:
        df = df.withColumn("row", row).withColumn("column", column)
        tile = F.col("row") * F.col("tiles") + F.col("column")
        return df.select(
            "leader", tile.alias("tile"), "node", "root", F.lit(is_probe).alias("asks")
        )

    probe_tiles = assign_tiles(
        probes, _random_tile(F.col("outsider_tiles")), explode_range("tiles"), True
    )
    return probe_tiles.unionByName(
        assign_tiles(
            targets,
            explode_range("outsider_tiles"),
            _random_tile(F.col("tiles")),
            False,
        )
    )


def _verify_candidate_pairs(
    tiles: DataFrame, nodes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return edges that connect every similar pair in a tile with at least one probe node (``asks``).

    Nodes that share a ``root`` are treated as already connected.
    """

    def merge_similar_nodes(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("asks", "descending")])
        shingle_sets = settings.sets_of(tile)
        sketches = shingle_sets.folded_sketches()
        initial_roots = tile["root"].to_numpy()
        roots = initial_roots.copy()
        for i in np.flatnonzero(tile["asks"].to_numpy()):
            unconnected = i + 1 + np.flatnonzero(roots[i + 1 :] != roots[i])
            candidates = shingle_sets.may_be_similar(sketches, i, unconnected)
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                if shingle_sets.similarity(i, j):
                    new_root, old_root = sorted((roots[i], roots[j]))
                    roots[roots == old_root] = new_root
                    candidates = candidates[roots[candidates] != new_root]
        changed = roots != initial_roots
        return pa.table({"node": initial_roots[changed], "root": roots[changed]})

    with_texts = tiles.join(nodes.select("node", "text").dropna(), "node")
    return with_texts.groupBy("leader", "tile").applyInArrow(
        merge_similar_nodes, "node long, root long"
    )


def _cluster_distinct_texts(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Cluster the distinct texts and materialize one row for each.

    Rows hold ``digest``, ``n_shingles``, ``component_id`` and ``stands_for`` (true for the component's representative).
    """
    with interim_tables(docs.sparkSession) as materialize:
        nodes = materialize(
            _compute_node_signatures(materialize(_deduplicate_texts(docs)), settings)
        )
        groups = materialize(_build_candidate_groups(nodes))
        tile_weight = _max_tile_weight(groups, settings)
        groups = groups.withColumn("tiles", _tile_count(tile_weight))
        components = connected_components(
            _verify_candidate_pairs(_assign_initial_tiles(groups), nodes, settings),
            materialize,
        )
        split_groups = groups.filter("tiles > 1")
        if not split_groups.isEmpty():
            remaining_edges = _verify_candidate_pairs(
                _assign_remaining_tiles(
                    split_groups, components, tile_weight, materialize
                ),
                nodes,
                settings,
            )
            components = connected_components(
                components.unionByName(remaining_edges), materialize
            )

        with_roots = nodes.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        representative = F.min(
            F.struct(F.isnull("first_doc"), "first_doc", "digest")
        ).alias("first")
        clusters = with_roots.join(
            with_roots.groupBy("root").agg(representative), "root"
        ).select(
            "digest",
            "n_shingles",
            F.col("first.first_doc").alias("component_id"),
            (F.col("first.digest") == F.col("digest")).alias("stands_for"),
        )
        return stored(clusters)


def near_duplicate_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each input row.

    Null texts and texts without words have no shingles and match nothing, not even exact duplicates. Rows that
    share a ``doc_id`` are matched independently by their own text. A row with a null ``doc_id`` matches like any other,
    but ``component_id`` is null only if the component has no other id. Other columns are ignored.
    """
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    clusters = _cluster_distinct_texts(docs, settings)
    return (
        _compute_doc_digests(docs)
        .join(clusters, "digest")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
    )


def similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return similar document pairs as ``doc_id``, ``other_id``, ``jaccard`` and ``is_copy``.

    Each distinct text is represented by its smallest id. There is one row per pair of similar representatives, and one
    ``is_copy`` row linking each additional id of a text to its representative. Texts without words produce no rows, and
    a null id appears only for a text with no other id. The output is quadratic in the size of a near-duplicate cluster;
    use ``near_duplicate_components`` to avoid that cost when cluster membership is enough.
    """

    def find_pairs(tile: pa.Table) -> pa.Table:
        shingle_sets = settings.sets_of(tile)
        sketches = shingle_sets.folded_sketches()
        buckets = tile["home"].to_numpy()
        is_single_bucket = (buckets == buckets[0]).all()
        scored_pairs = []
        for i in range(len(tile)):
            candidates = (
                i
                + 1
                + np.flatnonzero(is_single_bucket | (buckets[i + 1 :] != buckets[i]))
            )
            scored_pairs += [
                (i, j, shingle_sets.similarity(i, j))
                for j in shingle_sets.may_be_similar(sketches, i, candidates)
            ]
        *endpoints, jaccard = (
            np.array([pair for pair in scored_pairs if pair[2]]).reshape(-1, 3).T
        )
        ids = [
            tile["first_doc"].take(indices.astype(np.int64)) for indices in endpoints
        ]
        return pa.table([*ids, jaccard], ["one", "other", "jaccard"])

    with interim_tables(docs.sparkSession) as materialize:
        nodes = materialize(
            _compute_node_signatures(materialize(_deduplicate_texts(docs)), settings)
        )
        groups = _build_candidate_groups(nodes).withColumn(
            "tiles", _tile_count(settings.tile_shingles)
        )
        bucketed = groups.withColumn("home", _random_tile(F.col("tiles")))
        tiles = bucketed.withColumn("away", explode_range("tiles")).withColumn(
            "tile", F.sort_array(F.array("home", "away"))
        )
        with_texts = tiles.join(
            nodes.select("node", "first_doc", "text").filter("text IS NOT NULL"), "node"
        )
        pairs = with_texts.groupBy("leader", "tile").applyInArrow(
            find_pairs, "one long, other long, jaccard double"
        )
        ids = F.sort_array(F.array("one", "other"))
        edges = pairs.select(ids[0], ids[1], "jaccard", F.lit(False))

        duplicates = (
            _compute_doc_digests(docs)
            .join(nodes.filter("n_shingles > 0"), "digest")
            .filter("doc_id != first_doc")
        )
        duplicate_edges = duplicates.select(
            "first_doc", "doc_id", F.lit(1.0), F.lit(True)
        )
        return stored(
            edges.union(duplicate_edges)
            .toDF("doc_id", "other_id", "jaccard", "is_copy")
            .distinct()
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row per component, with its smallest ``doc_id``, plus all rows without words.

    All columns are preserved. Ties between rows with the same id and text are broken arbitrarily. Such duplicates are
    reduced to one per input task before the shuffle, and rows without words are not shuffled, so neither causes skew.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()

    def join_key(digest: Column, doc_id: Column) -> Column:
        return F.struct(digest.alias("digest"), doc_id.cast("long").alias("doc_id"))

    representatives = _cluster_distinct_texts(docs, settings).filter(
        "stands_for AND n_shingles > 0"
    )
    representative_keys = representatives.select(
        join_key(F.col("digest"), F.col("component_id")).alias(key_col)
    )
    has_words = null_to_empty("text").rlike(r"\S")
    keyed_docs = docs.filter(has_words).withColumn(
        key_col, join_key(_text_digest(), F.col("doc_id"))
    )
    deduplicated = keyed_docs.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    ).filter(f"{rank_col} = 1")
    # Use an inner join: Spark would push a semi join below the window and shuffle the duplicates before dropping them.
    return (
        deduplicated.join(representative_keys, key_col)
        .drop(key_col, rank_col)
        .union(docs.filter(~has_words))
    )
