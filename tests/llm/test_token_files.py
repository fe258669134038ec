import shutil
from itertools import accumulate

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlake.llm.inputs import tokenizer_path
from fleetlake.llm.queries import WORD_TOKENIZER
from fleetlake.llm.token_files import (
    LibraryTokenizer,
    SequenceFile,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    assert_same_tuples,
    make_edge_case_documents,
    generate_text,
    table,
    collect_tuples,
    with_conflicting_columns,
)


def load_word_tokenizer(by_piece=True):
    return LibraryTokenizer.from_file(tokenizer_path(WORD_TOKENIZER), by_piece)


def expected_documents(docs, end_id):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    docs = sorted(
        docs, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )
    token_ids = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in docs
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in docs),
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )


@pytest.mark.parametrize(
    "by_piece, end_id, length, file_tokens",
    [(True, 2, 2048, 2**26), (False, 70_000, 7, 100)],
)
def test_round_trip_preserves_document_tokens_and_order(
    spark, tmp_path, setting, by_piece, end_id, length, file_tokens
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    docs = [
        *make_edge_case_documents(),
        *((doc_id, f"# {generate_text(doc_id, doc_id)}") for doc_id in range(40)),
    ]
    conflicting_df = with_conflicting_columns(
        table(spark, docs), "start", "file", "part"
    )
    write_token_files(
        conflicting_df,
        str(tmp_path),
        load_word_tokenizer(by_piece),
        end_id,
        length,
        file_tokens,
    )
    assert_same_tuples(
        collect_tuples(read_token_files(spark, str(tmp_path))),
        expected_documents(docs, end_id),
    )


def test_rows_with_duplicate_ids_are_split_across_partitions_in_order(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = [(7, generate_text(seed, 12)) for seed in range(90)]
    manifest_df = write_token_files(
        table(spark, docs), str(tmp_path), load_word_tokenizer(), 2
    )
    assert max(collect_tuples(manifest_df, "n_documents")) < (45,)
    assert_same_tuples(
        collect_tuples(read_token_files(spark, str(tmp_path))),
        expected_documents(docs, 2),
    )


def test_sequences_support_zero_copy_random_access(spark, tmp_path):
    docs = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(20)]
    manifest_df = write_token_files(
        table(spark, docs),
        f"file://{tmp_path}",
        load_word_tokenizer(),
        2,
        sequence_length=64,
    )
    file_names = [row.file for row in manifest_df.orderBy("start").collect()]
    allocated_bytes_before = pa.total_allocated_bytes()
    files = [SequenceFile(f"{tmp_path}/{file_name}") for file_name in file_names]
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_bytes_before

    assert [len(file) for file in files] == [
        row.n_sequences for row in manifest_df.orderBy("start").collect()
    ]
    assert {
        len(sequence[name])
        for sequence in sequences
        for name in ("input_ids", "attention_mask")
    } == {64}
    non_padding_tokens = [
        token
        for sequence in sequences
        for token in sequence["input_ids"]
        .filter(sequence["attention_mask"])
        .to_pylist()
    ]
    assert non_padding_tokens == [
        token for _, _, token_ids in expected_documents(docs, 2) for token in token_ids
    ]
    assert all(
        sequence["document_start"].true_count == len(sequence["doc_ids"])
        for sequence in sequences
    )


def test_orphan_files_are_ignored_and_committed_output_is_not_overwritten(
    spark, tmp_path
):
    docs_df = table(spark, [(1, "a b")])
    (file_name,) = collect_tuples(
        write_token_files(docs_df, str(tmp_path), load_word_tokenizer(), 2), "file"
    )[0]
    shutil.copy(tmp_path / file_name, tmp_path / "part-000000-0000-lost.arrows")
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), load_word_tokenizer(), 2)


def test_empty_table_writes_no_token_files(spark, tmp_path):
    assert write_token_files(
        table(spark, []), str(tmp_path), load_word_tokenizer(), 2
    ).isEmpty()
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == []
