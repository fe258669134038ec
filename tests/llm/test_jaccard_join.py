import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm.components import connected_components
from fleetlake.llm.frames import stored
from fleetlake.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    near_duplicate_components,
    similar_pairs,
)
from fleetlake.llm.parity_sketch import ShingleSets
from tests.llm.brute_force import find_near_duplicate_groups, shingles
from tests.llm.corpus import (
    assert_same_tuples,
    replace_random_words,
    generate_unique_words,
    make_edge_case_documents,
    generate_text,
    table,
    collect_tuples,
    with_conflicting_columns,
)


def make_near_duplicate_corpus():
    """Build a corpus with near duplicates around the threshold, a similarity chain, exact duplicates and a shared passage."""
    texts = [
        replace_random_words(generate_text("crowd", 150), seed, seed % 5)
        for seed in range(80)
    ]
    texts += [
        replace_random_words(generate_text(size, size), seed, size // 90)
        for size in (6, 20, 95, 400, 1500)
        for seed in range(4)
    ]
    texts += [
        " ".join(generate_unique_words("c", 400).split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    texts += [generate_text("copied", 50)] * 60 + [
        f"{generate_text('quoted', 70)} {generate_text(seed, 5 + seed)}"
        for seed in range(40)
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(), JoinSettings(block_bytes=40_000, tile_shingles=2_000)],
    ids=["whole", "in tiles"],
)
def test_components_match_brute_force_regardless_of_partitioning(spark, settings):
    docs = make_near_duplicate_corpus()
    conflicting_df = with_conflicting_columns(
        table(spark, docs), "node", "digest", "component_id", "block"
    )
    assert_same_tuples(
        collect_tuples(near_duplicate_components(conflicting_df, settings)),
        find_near_duplicate_groups(docs),
    )


@pytest.mark.parametrize("percent", [60, 80, 95, 100])
@pytest.mark.parametrize(
    "counted", [True, False], ids=["exact counts", "saturated counts"]
)
def test_similar_sets_share_a_signature_and_pass_the_hamming_filter(percent, counted):
    sizes = [*range(1, 45), *range(45, 400, 7)]
    texts = [
        " ".join(generate_unique_words("w", size + shift).split()[shift:])
        for size in sizes
        for shift in (0, size // 9)
    ]
    shingle_sets = ShingleSets(pa.array(texts), 1, percent)
    parts = shingle_sets.parts()
    sketches = shingle_sets.folded_sketches()
    counts = Counter(parts.keys)
    signatures = defaultdict(set)
    for text_index, key in zip(
        *parts.signatures(
            np.array([counts[key] if counted else 255 for key in parts.keys])
        )
    ):
        signatures[text_index].add(key)
    for (i, left), (j, right) in combinations(
        enumerate(shingles(text, 1) for text in texts), 2
    ):
        is_similar = 100 * len(left & right) >= percent * len(left | right)
        assert shingle_sets.similarity(i, j) == is_similar * len(left & right) / len(
            left | right
        )
        if is_similar:
            assert signatures[i] & signatures[j] and len(
                shingle_sets.may_be_similar(sketches, i, np.array([j]))
            )


def test_finds_all_similar_pairs_without_expanding_exact_duplicates(spark):
    docs = [
        (doc_id, text)
        for doc_id, text in make_near_duplicate_corpus()
        if doc_id not in (None, 2001) and shingles(text)
    ]
    min_id_by_text = {text: doc_id for doc_id, text in sorted(docs, reverse=True)}
    shingle_sets = sorted(
        (doc_id, shingles(text)) for text, doc_id in min_id_by_text.items()
    )
    pairs = [
        (i, j, len(a & b) / len(a | b), False)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if not a.isdisjoint(b)
    ]
    duplicate_pairs = [
        (min_id_by_text[text], doc_id, 1.0, True)
        for doc_id, text in docs
        if min_id_by_text[text] != doc_id
    ]
    result_df = similar_pairs(
        table(spark, [*docs, (5000, ""), (5001, None)]),
        JoinSettings(tile_shingles=4_000),
    )
    assert_same_tuples(
        collect_tuples(result_df),
        [pair for pair in pairs if pair[2] >= 0.8] + duplicate_pairs,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    # Sharing 80 of 100 shingles meets the threshold exactly; 79 falls below it.
    docs = [
        (3, generate_unique_words("a", 104)),
        (2, generate_unique_words("A", 84)),
        (5, generate_unique_words("b", 104)),
        (4, generate_unique_words("b", 83)),
    ]
    docs += [
        (6, "twice"),
        (6, "twice"),
        (None, "twice"),
        (None, "alone"),
        (7, None),
        (8, " "),
        (9, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, docs), "digest", "component_id")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "digest",
        "component_id",
        "odd.name",
    ]
    assert_same_tuples(
        collect_tuples(deduplicated_df, "doc_id"),
        [(doc_id,) for doc_id in (2, 4, 5, 6, None, 7, 8, 9)],
    )


def test_repeated_rows_are_partially_deduplicated_before_shuffle(
    spark, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df = drop_near_duplicates(
        stored(table(spark, [(1, "again"), (None, None)] * 2_000))
    )
    deduplicated_df.explain()
    _, plan_below_partial_limit = capsys.readouterr().out.split(
        "row_number(), 1, Partial"
    )
    assert "Exchange" not in plan_below_partial_limit.partition("FileScan")[0]
    assert Counter(collect_tuples(deduplicated_df)) == {
        (1, "again"): 1,
        (None, None): 2_000,
    }


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_empty_text(spark, docs):
    assert_same_tuples(
        collect_tuples(near_duplicate_components(table(spark, docs))),
        find_near_duplicate_groups(docs),
    )


def test_connected_components_maps_chain_and_hub_nodes_to_minimum_id(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*pairwise(chain), *((999, node) for node in range(100, 160)), (500, 500)]
    roots = collect_tuples(
        connected_components(table(spark, edges, "node long, root long"), stored)
    )
    assert sorted(roots) == [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 160), 999]),
    ]
