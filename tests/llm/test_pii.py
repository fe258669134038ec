"""PII detection and masking tests. All addresses and numbers are synthetic or are examples from published standards."""

import random

from fleetlake.llm.pii import detect_pii, mask_personal_data
from fleetlake.llm.queries import BASE_PII_KINDS
from tests.llm.brute_force import find_base_pii_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_tuples,
    table,
    collect_tuples,
    with_conflicting_columns,
)


def collect_pii_spans(spark, texts, **options):
    rows = collect_tuples(
        detect_pii(
            with_conflicting_columns(table(spark, enumerate(texts)), "spans"), **options
        ),
        "doc_id",
        "spans",
    )
    return [[tuple(span.values()) for span in spans] for _, spans in sorted(rows)]


def test_base_spans_match_reference_patterns(spark):
    fragments = [
        "a@b.c",
        "@",
        "x",
        ".",
        "-",
        " ",
        "+",
        "%",
        "_",
        "(",
        ")",
        "1",
        "0",
        "255",
        "256",
        "1.2.3.4",
        "🚌",
        "é",
        "\n",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "378282246310005",
        "+55 (31) 5555-0100",
        "00000000001",
        "order",
        "٣",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS[:-1]
    for text, spans in zip(texts, collect_pii_spans(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span[0] in BASE_PII_KINDS
        ] == find_base_pii_spans(text), text


def test_matches_are_validated_by_checksum_or_context(spark):
    expected_kinds = {
        "GB82 WEST 1234 5698 7654 32 and DE89370400440532013000": ["iban", "iban"],
        "GB83 WEST 1234 5698 7654 32": [],
        "529.982.247-25": ["cpf"],
        "529.982.247-26 or 111.111.111-11": [],
        "her SSN is 078-05-1120": ["ssn"],
        "lot 078-05-1120, SSN of the invoice": ["ssn"],
        "lot 078-05-1120": [],
        "ssn 000-05-1120": [],
        "(212) 555-0100 is the phone": ["local_phone"],
        "phone +1 (212) 555-0100": ["phone"],
        "212-555-0100": [],
    }
    actual_kinds = [
        [span[0] for span in spans if span[0] != "card"]
        for spans in collect_pii_spans(spark, expected_kinds)
    ]
    assert actual_kinds == list(expected_kinds.values())


def test_context_words_adjust_score(spark):
    texts = [
        "10.0.0.1",
        "Server 10.0.0.1",
        "version 10.0.0.1",
        f"server{' ' * 40}10.0.0.1",
        "observer 10.0.0.1",
    ]
    assert [spans[0][3] for spans in collect_pii_spans(spark, texts)] == [
        0.7,
        1.0,
        0.5,
        0.7,
        0.7,
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 400_000 + " @",
        "1" * 400_000,
        "1 " * 200_000,
        "a@" + "b." * 100_000 + "c",
        "é a@b.cd " * 30_000,
    ]
    spans_per_text = collect_pii_spans(spark, texts)
    assert [len(spans) for spans in spans_per_text] == [0, 0, 0, 1, 30_000]
    assert spans_per_text[-1][-1][1:3] == (9 * 29_999 + 2, 9 * 29_999 + 8)


def test_masking_replaces_only_pii_spans(spark):
    expected_by_text = {
        "🚌 a@b.cd\ufeff, 4111-1111-1111-1111 or 10.0.0.1": "🚌 [EMAIL]\ufeff, [CARD] or [IP]",
        "\ufeffroot@10.0.0.1.example.org!": "\ufeff[EMAIL]!",
        "+378282246310005 x": "[PHONE] x",
        "é a@b.cd " * 20_000: "é [EMAIL] " * 20_000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text in expected_by_text] * 2), "spans"
    )
    assert_same_tuples(
        collect_tuples(mask_personal_data(docs_df)),
        [(None, text, "theirs", "theirs") for text in expected_by_text.values()] * 2,
    )


def test_masking_uses_no_python_udf_and_detection_handles_empty_table(spark, capsys):
    masked_df = mask_personal_data(table(spark, [(1, "a")]))
    masked_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert collect_tuples(detect_pii(table(spark, []))) == []
