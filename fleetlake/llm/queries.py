"""Queries that run each operator on its full table in a corpus directory and return a summary row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import bpe, inputs
from fleetlake.llm.decontamination import find_benchmark_passages
from fleetlake.llm.html_extraction import extract_main_text, fit_extraction_model
from fleetlake.llm.jaccard_join import near_duplicate_components
from fleetlake.llm.page_layouts import generate_synthetic_pages
from fleetlake.llm.pii import detect_pii
from fleetlake.llm.quality import assess_quality
from fleetlake.llm.substring_dedup import remove_repeated_passages
from fleetlake.llm.token_files import (
    LibraryTokenizer,
    read_token_files,
    write_token_files,
)
from fleetlake.llm.toxicity import score_toxicity, train_toxicity_model
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.7
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def _n_tokens() -> Column:
    return (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using a model trained on synthetic pages."""
    pages = extract_main_text(
        inputs.read_web_pages(spark, data_dir),
        fit_extraction_model(generate_synthetic_pages()),
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicate_components(inputs.read_documents(spark, data_dir))


def packed_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into token files in a scratch directory, then read them back and summarize each document."""
    tokenizer = LibraryTokenizer.from_file(
        inputs.tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_piece=True
    )
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        inputs.read_documents(spark, data_dir), output_dir, tokenizer, EOS_TOKEN_ID
    )
    tokenized_docs = read_token_files(spark, output_dir, as_bytes=True)
    return tokenized_docs.select(
        "doc_id", "start", _n_tokens(), F.crc32("token_ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third is held out; the rest supply positives, unlabelled text and the prior."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )
    docs = inputs.read_documents(spark, data_dir).select(
        "doc_id", "text", is_held_out.alias("held_out")
    )
    labels = inputs.read_labels(spark, data_dir).filter(~is_held_out)
    training_docs = docs.filter("NOT held_out")
    toxic_docs = training_docs.join(
        broadcast_if_small(labels.filter("toxic = 1").select("doc_id")),
        "doc_id",
        "semi",
    )
    model = train_toxicity_model(
        toxic_docs, training_docs, prior=labels.agg(F.avg("toxic")).first()[0] or 0.0
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, with a count and digest of the matched items."""
    overlaps = find_benchmark_passages(
        inputs.read_documents(spark, data_dir), inputs.read_benchmark(spark, data_dir)
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detect_pii(inputs.read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and decoded text."""
    tokenizer = bpe.ByteLevelBpe.from_file(
        inputs.tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    round_trip_docs = bpe.encode_and_decode(
        inputs.read_documents(spark, data_dir), tokenizer, as_bytes=True
    )
    return round_trip_docs.select(
        "doc_id",
        _n_tokens(),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity under models trained on trusted documents, and whether to keep it."""
    return assess_quality(
        inputs.read_documents(spark, data_dir), inputs.read_trusted_ids(spark, data_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; report removed word counts and digests of the remaining text."""
    deduplicated_docs = remove_repeated_passages(inputs.read_documents(spark, data_dir))
    return deduplicated_docs.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
