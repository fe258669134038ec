"""Pipeline that converts a folder of raw documents into training-ready token ids.

Each stage takes the session, the previous stage's output, and the corpus folder. All stages except the last preserve
the document schema. Every stage's output is materialized as Parquet before the next one reads it, so losing an
executor recomputes at most part of one stage.

Every stage accepts full texts of any length, passes extra columns through, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import bpe, inputs
from fleetlake.llm.decontamination import drop_contaminated
from fleetlake.llm.frames import interim_tables, null_to_empty, stored, temp_column_name
from fleetlake.llm.jaccard_join import drop_near_duplicates
from fleetlake.llm.pii import mask_personal_data
from fleetlake.llm.quality import drop_low_quality
from fleetlake.llm.queries import BYTE_TOKENIZER


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words, or with high perplexity under models trained on the trusted documents.

    Rows with a null id, or in a language with too few trusted documents, are kept. Rows with the same id and language
    are kept or dropped together.
    """
    return drop_low_quality(docs, inputs.read_trusted_ids(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Identical rows are deduplicated and null ids sort last. Rows with no words are never grouped and are all kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps benchmark passages.

    The filter depends only on the text, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    return drop_contaminated(docs, inputs.read_benchmark(spark, sf_dir))


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a type placeholder and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the original text).

    All rows are kept, null text yields no ids, and existing columns with these names are overwritten.
    """
    tokenizer = bpe.ByteLevelBpe.from_file(inputs.tokenizer_path(BYTE_TOKENIZER))
    decoded_col = temp_column_name()
    tokenized_df = bpe.encode_and_decode(docs, tokenizer, into=decoded_col)
    round_trip = F.col(decoded_col) == null_to_empty("text")
    n_tokens = F.size("token_ids").cast("long")
    return tokenized_df.withColumns(
        {"n_tokens": n_tokens, "round_trip": round_trip}
    ).drop(decoded_col)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", mask_pii),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a corpus folder."""
    docs = inputs.read_documents(spark, sf_dir)
    with interim_tables(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(STAGES[-1][1](spark, docs, sf_dir))
