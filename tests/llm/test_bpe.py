import json
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlake.llm import bpe
from fleetlake.llm.arrays import slice_by_bytes
from fleetlake.llm.inputs import tokenizer_path
from fleetlake.llm.piece_cache import PieceCache
from fleetlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from fleetlake.llm.token_automaton import TokenAutomaton
from fleetlake.llm.token_files import LibraryTokenizer
from tests.llm.brute_force import pack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_tuples,
    make_edge_case_documents,
    table,
    collect_tuples,
    with_conflicting_columns,
)

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.ByteLevelBpe.from_file(tokenizer_path(BYTE_TOKENIZER))


def encode_with_library(tokenizer_name, texts):
    encodings = Tokenizer.from_file(tokenizer_path(tokenizer_name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def generate_fuzz_texts():
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,!?#&*\")<|>sStd09éèßΣİ\u0301\u0338🚌語",
        " ",
        " ",
        "ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    return (
        texts
        + [
            "".join(chr(rng.randrange(1, 0xD800)) for _ in range(20))
            for _ in range(300)
        ]
        + EDGE_CASE_TEXTS
    )


def reference_bpe_merge(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for left, right in merges:
        index = 0
        while index < len(tokens):
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [left + right]
            index += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    vocabulary = dict(SINGLE_BYTE_VOCAB)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in vocabulary and len(left + right) < 7:
            vocabulary[left + right] = len(vocabulary)
            tokens.append(left + right)
            merges.append((left, right))
    automaton = TokenAutomaton(vocabulary, merges)
    for word in (
        bytes(letters)
        for length in range(9)
        for letters in product(b"ab", repeat=length)
    ):
        assert automaton.encode(word) == [
            vocabulary[token] for token in reference_bpe_merge(word, merges)
        ]
    canonical_tokens = [
        token for token in tokens if reference_bpe_merge(token, merges) == [token]
    ]
    for first, second in product(canonical_tokens, repeat=2):
        is_canonical = reference_bpe_merge(first + second, merges) == [first, second]
        assert automaton.has_arc(vocabulary[first], vocabulary[second]) == is_canonical


def test_token_ids_match_library_when_cache_overflows(tokenizer):
    texts = generate_fuzz_texts()
    cache = PieceCache(tokenizer.encode_each, max_bytes=100_000)
    ids = [
        row
        for start in range(0, len(texts), 500)
        for row in cache(pa.array(texts)[start : start + 500]).to_pylist()
    ]
    assert ids == encode_with_library(BYTE_TOKENIZER, texts)


def test_encoding_by_piece_preserves_word_tokenizer_ids():
    texts = generate_fuzz_texts()
    piece_tokenizer = LibraryTokenizer.from_file(
        tokenizer_path(WORD_TOKENIZER), by_piece=True
    )
    assert piece_tokenizer.encoder()(
        pa.array(texts)
    ).to_pylist() == encode_with_library(WORD_TOKENIZER, texts)


def test_edge_case_rows_match_library_encoding_and_round_trip(spark, tokenizer):
    texts = [text for _, text in make_edge_case_documents()]
    expected = [
        (text, ids, text or "")
        for text, ids in zip(texts, encode_with_library(BYTE_TOKENIZER, texts))
    ]
    docs = with_conflicting_columns(
        table(spark, make_edge_case_documents()), "token_ids", "decoded"
    )
    columns = ("text", "token_ids", "decoded")
    assert_same_tuples(
        collect_tuples(bpe.decode(bpe.encode(docs, tokenizer), tokenizer), *columns),
        expected,
    )
    single_pass_rows = collect_tuples(
        bpe.encode_and_decode(docs, tokenizer, as_bytes=True), *columns
    )
    assert_same_tuples(
        single_pass_rows,
        [(text, pack_ids(ids), decoded) for text, ids, decoded in expected],
    )
    assert collect_tuples(bpe.encode_and_decode(table(spark, []), tokenizer)) == []


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer):
    rng = random.Random(0)
    library_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    id_lists = [rng.choices([*range(90, 260), 50256, 60000], k=12) for _ in range(200)]
    expected = [
        (ids, library_tokenizer.decode(ids, skip_special_tokens=False))
        for ids in id_lists
    ] + [(None, ""), ([None, -1], "")]
    df = table(spark, [(ids,) for ids, _ in expected], "token_ids array<int>")
    assert_same_tuples(collect_tuples(bpe.decode(df, tokenizer)), expected)


def test_rejects_unsupported_tokenizers_and_out_of_order_merges():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteLevelBpe(
            json.loads(Path(tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8"))
        )
    with pytest.raises(ValueError, match="out of order"):
        TokenAutomaton(
            SINGLE_BYTE_VOCAB | {b"ab": 256, b"abc": 257}, [(b"ab", b"c"), (b"a", b"b")]
        )


def test_slice_by_bytes_splits_at_text_boundaries():
    texts = pa.array(["skipped", "abc", None, "de", "a long text", "", "f"])[1:]
    assert [chunk.to_pylist() for chunk in slice_by_bytes(texts, 4)] == [
        ["abc", None, "de"],
        ["a long text"],
        ["", "f"],
    ]
    assert [chunk.to_pylist() for chunk in slice_by_bytes(texts[:0], 4)] == [[]]


def test_sliced_round_trip_matches_library(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_ROUND_TRIP_BYTES", 50)
    texts = [*generate_fuzz_texts()[:300], None, ""]
    result = (
        bpe.encode_and_decode(table(spark, enumerate(texts)).coalesce(1), tokenizer)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in result] == encode_with_library(
        BYTE_TOKENIZER, texts
    )
    assert [row.decoded for row in result] == [text or "" for text in texts]
