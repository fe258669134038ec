"""Small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

VOCABULARY = [
    "".join(parts)
    for parts in product(
        "bdfklmnprst", "aeiou", ["", "n", "sa", "lé", "rinto", "kalabama"]
    )
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é\u00a0ß İ ΣΑΣ e\u0301 \u2003 x\u0085 \n y",
    "日本語のテキスト、 emoji 🚌🚌 and\x00nul\x1f \ufeff",
    "it's   they'll 'tis 1234567.89, (a)<|endoftext|>  <|endoftext|>\n\n x.<|startoftext|> # ",
    "x" * 30_000,
]


def generate_text(seed, num_words):
    """Generate text from independently sampled words with Zipf-distributed frequencies."""
    return " ".join(random.Random(seed).choices(VOCABULARY, _ZIPF_WEIGHTS, k=num_words))


def generate_unique_words(prefix, num_words):
    """Generate distinct, numbered words that do not occur in the vocabulary."""
    return " ".join(f"{prefix}{index}" for index in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Replace randomly chosen words in the text with new, unique words."""
    rng, words = random.Random(seed), text.split()
    for index in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents():
    """Return documents with edge-case and very long texts, duplicate rows, duplicate ids and null ids."""
    shared_text = generate_text("shared", 40)
    return [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2000, generate_text("long", 60_000)),
        *[(2001, shared_text)] * 2,
        (2001, generate_text("other", 40)),
        (-5, f"{generate_text('negative', 20)} {shared_text}"),
        (None, shared_text),
        (None, None),
    ]


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with three partitions from tuples."""
    schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).repartition(3)


def with_conflicting_columns(df, *names):
    """Add string columns that collide with an operator's output or temporary columns, plus one that needs quoting."""
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in (*names, "odd.name"))
    )


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a list of tuples."""
    return [
        tuple(row.values())
        for row in (df.select(*columns) if columns else df).toArrow().to_pylist()
    ]


def assert_same_tuples(actual, expected):
    """Assert that both inputs contain the same tuples with the same counts, ignoring order."""
    actual, expected = Counter(map(repr, actual)), Counter(map(repr, expected))
    assert (
        [row[:300] for row in actual - expected]
        == []
        == [row[:300] for row in expected - actual]
    )
