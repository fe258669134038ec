import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm.decontamination import drop_contaminated, find_benchmark_passages
from fleetlake.llm.wu_manber import WuManber
from tests.llm.brute_force import find_benchmark_matches, ngrams
from tests.llm.corpus import (
    assert_same_tuples,
    generate_unique_words,
    make_edge_case_documents,
    generate_text,
    table,
    collect_tuples,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids", "contaminated")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=400),
    st.lists(st.integers(0, 2), min_size=7, max_size=30),
    st.integers(1, 7),
)
def test_search_finds_every_occurrence_of_every_pattern(text, source, length):
    patterns = sorted(set(ngrams(source, length)))
    matches = WuManber(np.array(patterns, np.uint32)).find(np.array(text, np.uint32))
    expected = [
        (start, patterns.index(ngram))
        for start, ngram in enumerate(ngrams(text, length))
        if ngram in patterns
    ]
    assert sorted(zip(*matches)) == expected


def test_shift_table_skips_nearly_all_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 1000, (500, 13), np.uint32))
    assert len(matcher.stops(rng.integers(0, 1000, 100_000, np.uint32))) < 1000


@pytest.mark.parametrize("part_bytes", [10**6, 300], ids=["one part", "several parts"])
def test_benchmark_passages_match_brute_force(spark, part_bytes):
    long_item = generate_text("item", 40)
    items = [
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (2, "One"),
        (3, "ba, BA ban"),
        (None, generate_text("shared", 20)),
    ]
    items += [(4, None), (5, "?!"), (6, "end start"), (7, "é\u00a0ß")]
    words = long_item.split()
    docs = [
        (
            size,
            f"{generate_text(size, 30)} {'-'.join(words[3 : 3 + size]).replace('b', 'B')}.",
        )
        for size in range(10, 30)
    ]
    docs += [
        *make_edge_case_documents(),
        *((doc_id, "start and end") for doc_id in range(50, 60)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, docs), "n_words", "hit_words", "item_ids", "n_hit"
    )
    result = find_benchmark_passages(
        docs_df, table(spark, items, BENCHMARK_SCHEMA), part_bytes=part_bytes
    )
    assert_same_tuples(
        collect_tuples(result, *RESULT_COLUMNS), find_benchmark_matches(docs, items)
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_unique_words("q", 13)
    docs = [
        (1, f"{item} {generate_unique_words('w', 247)}"),
        (2, f"{item} {generate_unique_words('w', 248)}"),
        (3, None),
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(table(spark, docs), "contaminated", "row"),
        table(spark, [(1, item)], BENCHMARK_SCHEMA),
    )
    assert_same_tuples(
        collect_tuples(clean_df),
        [(*row, "theirs", "theirs", "theirs") for row in docs[1:]],
    )


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, docs, items):
    result = find_benchmark_passages(
        table(spark, docs), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_tuples(result, *RESULT_COLUMNS) == find_benchmark_matches(
        docs, items
    )
