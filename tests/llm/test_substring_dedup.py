import pytest

from fleetlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.brute_force import remove_duplicate_spans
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


@pytest.mark.parametrize(
    "division",
    [
        {},
        {"block_bytes": 20_000, "sketch_depth": 3},
        {"block_bytes": 50_000, "counters_per_byte": 0.0001},
    ],
    ids=["one block", "many blocks", "overfull sketch"],
)
def test_result_matches_brute_force_regardless_of_partitioning(spark, division):
    passage = generate_text("passage", 60)
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)}\n{replace_random_words(passage, doc_id, doc_id % 3)}\t",
        )
        for doc_id in range(120)
    ]
    docs += [
        *make_edge_case_documents(),
        *((doc_id, "again " * 300) for doc_id in range(500, 520)),
    ]
    conflicting_df = with_conflicting_columns(
        table(spark, docs), "block", "n_words", "data", "exact"
    )
    assert_same_tuples(
        collect_tuples(remove_repeated_passages(conflicting_df, **division)),
        remove_duplicate_spans(docs),
    )


def test_removes_duplicate_spans_of_thirteen_words_but_not_twelve(spark):
    docs = [
        (1, generate_unique_words("w", 13)),
        (2, f"x {generate_unique_words('w', 12)} y"),
        (3, f"a  {generate_unique_words('w', 13)}\nb"),
        (4, generate_unique_words("W", 13)),
    ]
    result = sorted(collect_tuples(remove_repeated_passages(table(spark, docs))))
    assert [(n_words, n_removed) for _, n_words, n_removed, _ in result] == [
        (13, 0),
        (14, 0),
        (15, 13),
        (13, 0),
    ]
    assert result[2][3] == "a b"


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, docs):
    assert collect_tuples(
        remove_repeated_passages(table(spark, docs))
    ) == remove_duplicate_spans(docs)
