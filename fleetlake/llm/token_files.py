"""Packs a tokenized corpus into Arrow stream files of fixed-length sequences, and reads them back.

Documents are concatenated in id order, each terminated by an EOS token, and the token stream is split into
sequences. Documents never span files, and only the last sequence of a file is padded. Each row is one sequence:

==================  ==========================  ===================================================
``input_ids``       fixed-size list of uints    16 bits wide if the vocabulary allows it, else 32
``attention_mask``  fixed-size list of booleans false for padding
``document_start``  fixed-size list of booleans true at a document's first token
``doc_ids``         list of int64               the documents that start in this sequence
==================  ==========================  ===================================================

The EOS id may also be an ordinary token, so only ``document_start`` marks document boundaries. Files are
uncompressed so that a trainer can memory-map them for zero-copy random access (see ``SequenceFile``).

The Parquet table ``manifest`` lists the files in order and is written last. A retried task writes files under new
names, so a folder may contain orphaned files that the manifest does not list. Readers must ignore them.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm.arrays import sizes_to_offsets, list_array, pack_token_ids
from fleetlake.llm.frames import interim_tables, limit_arrow_batch_size
from fleetlake.llm.piece_cache import (
    PieceCache,
    TextEncoder,
    token_ids_to_arrow,
    worker_cached_encoder,
)
from fleetlake.sources.folders import Folder

_MANIFEST_NAME = "manifest"
_WRITE_STATS_SCHEMA = "part int, number int, file string, n_documents long, n_tokens long, n_sequences long"


def _resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return pyarrow.fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class LibraryTokenizer:
    """A JSON-serialized ``tokenizers`` tokenizer that encodes without special tokens, truncation or padding.

    ``by_piece`` encodes each distinct word once, which is many times faster. It produces the same ids for tokenizers
    that pre-tokenize like GPT-2 and CLIP (see ``piece_cache``), and must be disabled for others.
    """

    settings: str
    by_piece: bool = False

    @classmethod
    def from_file(cls, path: str, by_piece: bool = False) -> "LibraryTokenizer":
        """Load a tokenizer file on the driver; executors do not need a copy."""
        return cls(Path(path).read_text(encoding="utf-8"), by_piece)

    def largest_id(self) -> int:
        """Return the largest token id in the vocabulary."""
        return max(Tokenizer.from_str(self.settings).get_vocab().values())

    def encoder(self) -> TextEncoder:
        """Return a function that encodes texts to token ids. It must not be shared by concurrent tasks."""
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.settings)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_batch(texts: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]

        if self.by_piece:
            return PieceCache(encode_batch)
        return lambda texts: token_ids_to_arrow(
            encode_batch(texts.fill_null("").to_pylist())
        )


class _SequenceWriter:
    """Writes one token file, buffering token ids until they fill a sequence."""

    def __init__(self, path: str, sequence_length: int, id_dtype: np.dtype) -> None:
        self._length = sequence_length
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "document_start": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
            }
        )
        fs, fs_path = _resolve_file_system(path)
        self._sink = fs.open_output_stream(fs_path)
        self._stream = pa.ipc.new_stream(self._sink, self._schema)
        self._ids = np.empty(0, id_dtype)
        self._starts = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.n_documents = self.n_tokens = self.n_sequences = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and the start offset of each."""
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        self._write(len(self._ids) // self._length)

    def _write(self, n_sequences: int) -> None:
        if not n_sequences:
            return
        self.n_sequences += n_sequences
        size = n_sequences * self._length
        ids = np.pad(self._ids[:size], (0, max(0, size - len(self._ids))))
        attention_mask, is_start = np.zeros((2, size), bool)
        attention_mask[: len(self._ids)] = True
        doc_offsets = np.searchsorted(
            self._starts, np.arange(n_sequences + 1) * self._length
        )
        n_documents = int(doc_offsets[-1])
        is_start[self._starts[:n_documents]] = True
        columns = [
            pa.FixedSizeListArray.from_arrays(flat, self._length)
            for flat in (ids, attention_mask, is_start)
        ]
        doc_ids = list_array(self._doc_ids[:n_documents], doc_offsets)
        self._stream.write_batch(
            pa.record_batch([*columns, doc_ids], schema=self._schema)
        )
        self._ids, self._starts = self._ids[size:], self._starts[n_documents:] - size
        self._doc_ids = self._doc_ids[n_documents:]

    def close(self) -> None:
        """Pad and flush the last sequence, then close the file."""
        self._write(min(1, len(self._ids)))
        self._stream.close()
        self._sink.close()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: LibraryTokenizer,
    eos_id: int,
    sequence_length: int = 2048,
    tokens_per_file: int = 2**26,
) -> DataFrame:
    """Tokenize each ``text`` in full, write the ids to ``folder`` by ascending ``doc_id``, and return the manifest.

    A null or empty text produces only ``eos_id``. A null ``doc_id`` sorts first, and rows that share one are all
    written, ordered by text. Other columns are ignored. Empty input produces an empty manifest. A file rolls over
    after the batch that reaches ``tokens_per_file``. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    output_folder = Folder(spark, folder)
    if (output_folder / _MANIFEST_NAME).exists():
        raise FileExistsError(f"{folder} already holds token files")
    base_uri = output_folder.create().address()
    id_dtype = np.dtype(
        np.uint16 if max(tokenizer.largest_id(), eos_id) < 2**16 else np.uint32
    )
    encode = worker_cached_encoder(spark, tokenizer.encoder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        batches = iter(batches)
        for file_idx, first_batch in enumerate(batches):
            file_name = (
                f"part-{partition_id:06d}-{file_idx:04d}-{uuid.uuid4().hex[:12]}.arrows"
            )
            with closing(
                _SequenceWriter(f"{base_uri}/{file_name}", sequence_length, id_dtype)
            ) as writer:
                for batch in chain([first_batch], batches):
                    encoded = encode(batch["text"])
                    offsets = encoded.offsets.to_numpy()
                    ids = np.insert(
                        encoded.values.to_numpy().astype(id_dtype), offsets[1:], eos_id
                    )
                    writer.add(
                        batch["doc_id"], ids, offsets[:-1] + np.arange(len(batch))
                    )
                    if writer.n_tokens >= tokens_per_file:
                        break
            yield pa.record_batch(
                {
                    "part": np.int32([partition_id]),
                    "number": np.int32([file_idx]),
                    "file": [file_name],
                    "n_documents": [writer.n_documents],
                    "n_tokens": [writer.n_tokens],
                    "n_sequences": [writer.n_sequences],
                }
            )

    limit_arrow_batch_size(spark)
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    # Adding a text prefix to the range partitioning key preserves the sort order and splits up a skewed doc_id.
    sorted_docs = docs.repartitionByRange(
        "doc_id", F.substring("text", 1, 32)
    ).sortWithinPartitions("doc_id", "text")
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part", "number"))
    with interim_tables(spark) as materialize:
        file_stats = materialize(
            sorted_docs.mapInArrow(write_partition, _WRITE_STATS_SCHEMA)
        )
        manifest = file_stats.withColumn(
            "start", cumulative_tokens - F.col("n_tokens")
        ).drop("part", "number")
        manifest.write.parquet((output_folder / _MANIFEST_NAME).path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its document, token and sequence counts and global token offset ``start``."""
    return spark.read.parquet(f"{folder}/{_MANIFEST_NAME}")


def _batches(path: str) -> Iterator[pa.RecordBatch]:
    fs, fs_path = _resolve_file_system(path)
    with fs.open_input_file(fs_path) as source:
        yield from pa.ipc.open_stream(source)


def _iter_document_batches(
    path: str, base_offset: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a file's documents in batches. Each batch's last document is buffered, as it may continue in the next."""
    ids, starts, doc_ids = (
        np.empty(0, np.int32),
        np.empty(0, np.int64),
        pa.array([], pa.int64()),
    )

    def build_batch(offsets: np.ndarray) -> pa.RecordBatch:
        token_ids = (
            pack_token_ids(ids, offsets) if as_bytes else list_array(ids, offsets)
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids[: len(token_ids)],
                "start": base_offset + offsets[:-1],
                "token_ids": token_ids,
            }
        )

    for batch in _batches(path):
        new_ids, attention_mask, is_start = (
            column.flatten() for column in batch.columns[:3]
        )
        starts = np.concatenate(
            [starts, len(ids) + np.flatnonzero(is_start.to_numpy(zero_copy_only=False))]
        )
        ids = np.concatenate(
            [ids, new_ids.filter(attention_mask).to_numpy().astype(np.int32)]
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        yield build_batch(starts)
        base_offset += starts[-1]
        ids, starts, doc_ids = ids[starts[-1] :], np.zeros(1, np.int64), doc_ids[-1:]
    yield build_batch(np.array([0, len(ids)]))


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, its global token offset ``start``, and ``token_ids`` including EOS.

    ``token_ids`` is an array or, with ``as_bytes``, packed little-endian uint32 values, which are cheaper to checksum.
    """
    manifest = read_manifest(spark, folder).select("file", "start")
    base_uri = Folder(spark, folder).address()

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _iter_document_batches(
                f"{base_uri}/{entry['file']}", entry["start"], as_bytes
            )

    schema = (
        f"doc_id long, start long, token_ids {'binary' if as_bytes else 'array<int>'}"
    )
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read_files, schema)


class SequenceFile:
    """Random access to the sequences of one file, for a training data loader. Local files are memory-mapped."""

    def __init__(self, path: str) -> None:
        self._batches = list(_batches(path))
        self._bounds = sizes_to_offsets(
            np.array([len(batch) for batch in self._batches])
        )

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the columns of one sequence as zero-copy views."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_idx = np.searchsorted(self._bounds, index, side="right") - 1
        batch = self._batches[batch_idx]
        return {
            name: batch[name][index - self._bounds[batch_idx]].values
            for name in batch.schema.names
        }
