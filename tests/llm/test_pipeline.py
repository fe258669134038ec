"""Test the pipeline on synthetic documents and the queries on the sample corpus."""

import zlib
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlake import sql
from fleetlake.llm import queries
from fleetlake.llm.inputs import tokenizer_path
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.brute_force import pack_ids, sha256
from tests.llm.corpus import (
    assert_same_tuples,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    table,
    collect_tuples,
    with_conflicting_columns,
)


def documents(spark, rows):
    metadata_columns = {
        "lang": F.lit("en"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return table(spark, rows).withColumns(metadata_columns)


def write_corpus(spark, corpus_dir, docs_df, trusted=(), items=()):
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = table(
        spark,
        [(doc_id, 1, None) for doc_id in trusted],
        "doc_id long, quality int, toxic int",
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    table(spark, enumerate(items), "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {
        doc_id: generate_text(doc_id, 20 if doc_id < 200 else 400)
        for doc_id in range(230)
    }
    dirty_docs = {
        300: " ".join(f"{word}$$$" for word in generate_text(300, 200).split()),
        301: clean_docs[200],
        302: replace_random_words(clean_docs[201], 0, 3),
        303: f"{generate_text(303, 300)} {generate_text('item', 30)}",
        304: f"{generate_text(304, 400)} ana@example.org",
        305: None,
    }
    docs_df = documents(spark, (clean_docs | dirty_docs).items())
    corpus_dir = write_corpus(
        spark, tmp_path, docs_df, trusted=range(200), items=[generate_text("item", 30)]
    )
    rows_by_id = {
        row.doc_id: row for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }

    assert [doc_id for doc_id in sorted(rows_by_id) if doc_id >= 200] == [
        *range(200, 230),
        304,
    ]
    assert all(
        rows_by_id[doc_id].text == clean_docs[doc_id] for doc_id in range(200, 230)
    )
    assert rows_by_id[304].text.endswith(" [EMAIL]")
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    for row in rows_by_id.values():
        token_ids = reference_tokenizer.encode(row.text, add_special_tokens=False).ids
        assert (row.n_chars, row.token_ids, row.n_tokens, row.round_trip) == (
            len(row.text),
            token_ids,
            len(token_ids),
            True,
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_preserve_conflicting_columns(
    spark, tmp_path, name, stage
):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents()),
        "keep",
        "component_id",
        "n_words",
        "spans",
        "decoded",
    )
    result_df = stage(
        spark,
        docs_df,
        write_corpus(
            spark, tmp_path, docs_df, trusted=[2000, 2001, None], items=["one", None]
        ),
    )
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert name == "tokens" or result_df.dtypes == docs_df.dtypes
    expected_count = {"quality": 12, "near_duplicates": 13, "decontamination": 14}.get(
        name, 16
    )
    assert (
        collect_tuples(result_df, "keep", "component_id", "n_words", "spans", "decoded")
        == [("theirs",) * 5] * expected_count
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents(spark, []))
    ).isEmpty()


def read_sample_rows(sample_dir, table_name, *columns):
    return sorted(
        tuple(row.values())
        for row in pq.read_table(
            f"{sample_dir}/{table_name}.parquet", columns=[*columns]
        ).to_pylist()
    )


@pytest.fixture(scope="module")
def sample(sample_dir):
    return read_sample_rows(sample_dir, "documents", "doc_id", "text")


def test_deduplication_queries_match_brute_force_on_sample(spark, sample_dir, sample):
    assert_same_tuples(
        collect_tuples(queries.near_duplicate_groups(spark, sample_dir)),
        brute_force.find_near_duplicate_groups(sample),
    )
    expected = [
        (*fields, sha256(text))
        for *fields, text in brute_force.remove_duplicate_spans(sample)
    ]
    assert_same_tuples(
        collect_tuples(queries.repeated_passages(spark, sample_dir)), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
        queries.repeated_passages,
    ],
)
def test_queries_match_duckdb_sql_on_sample_and_edge_cases(
    spark, tmp_path, sample_dir, sample, query
):
    benchmark_items = [
        *(text for (text,) in read_sample_rows(sample_dir, "benchmark", "text")),
        "one",
        generate_text("shared", 20),
        "",
        None,
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents(spark, [*sample, *make_edge_case_documents()]),
        items=benchmark_items,
    )
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{corpus_dir}/{table_name}.parquet/*.parquet'"
            )
        assert_same_rows(
            query(spark, corpus_dir),
            pa.table(connection.sql(sql.read_sql_statement(query))),
        )


def test_contamination_and_pii_queries_match_brute_force_on_sample(
    spark, sample_dir, sample
):
    matches = brute_force.find_benchmark_matches(
        sample, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids)),
            contaminated,
        )
        for doc_id, n_words, hits, item_ids, contaminated in matches
    ]
    assert_same_tuples(
        collect_tuples(queries.benchmark_contamination(spark, sample_dir)), expected
    )
    span_hashes = [
        (
            doc_id,
            sha256(
                ",".join(
                    "{}:{}:{}".format(*span)
                    for span in brute_force.find_base_pii_spans(text)
                )
            ),
        )
        for doc_id, text in sample
    ]
    assert_same_tuples(
        collect_tuples(
            queries.personal_data_spans(spark, sample_dir), "doc_id", "base_sha256"
        ),
        span_hashes,
    )


def test_token_queries_match_reference_tokenizers_on_sample(spark, sample_dir, sample):
    doc_ids, texts = zip(*sample)
    byte_token_ids, word_token_ids = (
        [
            encoding.ids
            for encoding in Tokenizer.from_file(tokenizer_path(name)).encode_batch(
                list(texts), add_special_tokens=False
            )
        ]
        for name in (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER)
    )
    expected = zip(
        doc_ids,
        map(len, byte_token_ids),
        (sha256(pack_ids(ids)) for ids in byte_token_ids),
        map(sha256, texts),
    )
    assert_same_tuples(
        collect_tuples(queries.bpe_round_trip(spark, sample_dir)), expected
    )
    token_counts = [len(ids) + 1 for ids in word_token_ids]
    checksums = [zlib.crc32(pack_ids([*ids, 2])) for ids in word_token_ids]
    expected = zip(
        doc_ids, accumulate(token_counts, initial=0), token_counts, checksums
    )
    assert_same_tuples(
        collect_tuples(queries.packed_token_files(spark, sample_dir)), expected
    )


def test_classifiers_meet_accuracy_thresholds_on_sample(spark, sample_dir):
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    keep_by_id = dict(
        collect_tuples(queries.perplexity_verdicts(spark, sample_dir), "doc_id", "keep")
    )
    assert sum(
        keep_by_id[doc_id] == quality for doc_id, quality, _ in labels
    ) > 0.95 * len(labels)
    predictions = dict(
        collect_tuples(
            queries.toxicity_scores(spark, sample_dir).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    is_correct = [
        predictions[doc_id] == toxic
        for doc_id, _, toxic in labels
        if doc_id in predictions
    ]
    assert sum(is_correct) > 0.92 * len(is_correct)


def test_main_text_extraction_removes_footers_and_keeps_headings(spark, sample_dir):
    texts = [
        text
        for (text,) in collect_tuples(queries.page_main_text(spark, sample_dir), "text")
    ]
    assert len(texts) == len(read_sample_rows(sample_dir, "pages", "page_id"))
    assert all("\n" in text and "©" not in text for text in texts)
