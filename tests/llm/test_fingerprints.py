import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from fleetlake.llm.fingerprints import (
    add_fingerprints,
    digest,
    jaccard_similarity,
    matching_positions,
    syncmers,
)
from tests.llm.brute_force import ngrams
from tests.llm.corpus import (
    generate_unique_words,
    make_edge_case_documents,
    generate_text,
    table,
    collect_tuples,
    with_conflicting_columns,
)


def spark_hash(*values):
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else struct.pack("<q", value),
            state,
        )
    return state - 2**64 * (state >= 2**63)


def reference_syncmers(text, k, s):
    anchors = []
    for position, kmer in enumerate(
        ngrams([spark_hash(word) for word in text.split()], k)
    ):
        smer_hashes = [spark_hash(*smer) for smer in ngrams(kmer, s)]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append({"hash": spark_hash(*kmer), "position": position})
    return anchors


def compare_fingerprints(spark, left, right):
    pair_df = table(spark, [(left, right)], "a string, b string").select(
        syncmers("a").alias("a"), syncmers("b").alias("b")
    )
    return pair_df.select(
        jaccard_similarity("a", "b"),
        digest("a") == digest("b"),
        matching_positions("a", "b"),
    ).first()


@pytest.mark.parametrize("k, s", [(5, 2), (8, 3), (3, 2), (4, 1)])
def test_anchors_are_closed_syncmers_with_bounded_gaps(spark, k, s):
    texts = [generate_text(1, 500), generate_text(2, 30), "same " * 20]
    for text, anchors in collect_tuples(
        add_fingerprints(table(spark, enumerate(texts)), k=k, s=s), "text", "anchors"
    ):
        assert anchors == reference_syncmers(text, k, s)
        assert all(
            next_anchor["position"] - anchor["position"] <= k - s
            for anchor, next_anchor in ngrams(anchors, 2)
        )


def test_aligns_shared_passage_regardless_of_context(spark):
    passage = generate_unique_words("p", 60)
    similarity, digests_equal, matches = compare_fingerprints(
        spark,
        f"{generate_unique_words('a', 10)} {passage}",
        f"{generate_unique_words('b', 35)}\n{passage} c d",
    )
    assert 0.3 < similarity < 0.8 and not digests_equal
    assert len(matches) >= 56 // 3 and {
        match.right - match.left for match in matches
    } == {25}


@pytest.mark.parametrize(
    "left, right, near",
    [
        (None, "", 1),
        ("a b", " a\tb", 1),
        ("a b", "a c", 0),
        (generate_unique_words("a", 99), generate_unique_words("b", 99), 0),
    ],
)
def test_similarity_of_equal_and_unrelated_texts(spark, left, right, near):
    assert compare_fingerprints(spark, left, right)[:2] == (near, bool(near))


def test_text_without_spaces_uses_character_level_anchors(spark):
    text = "".join(chr(0x4E00 + offset) for offset in range(200))
    assert 0.3 < compare_fingerprints(spark, text, text[100:])[0] < 0.7


def test_edge_case_rows_and_empty_tables(spark, capsys):
    docs = make_edge_case_documents()
    result = add_fingerprints(
        with_conflicting_columns(table(spark, docs), "anchors", "hash")
    )
    assert result.filter(F.size("anchors") > 0).count() == len(docs)
    assert collect_tuples(add_fingerprints(table(spark, []))) == []
    result.explain()
    assert "Python" not in capsys.readouterr().out
