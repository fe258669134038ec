"""Byte-level BPE: encodes by traversing a token automaton, and decodes by emitting its transition labels."""

import json
import re
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from fleetlake.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    slice_by_bytes,
    pack_token_ids,
    get_bytes_and_offsets,
    struct_array,
)
from fleetlake.llm.frames import batch_udf, with_struct_fields
from fleetlake.llm.piece_cache import (
    PieceCache,
    split_into_pieces,
    worker_cached_encoder,
)
from fleetlake.llm.token_automaton import TokenAutomaton

# Tokenizer files represent visible bytes as their Latin-1 characters and map the rest to code points from 256 up.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_TO_LATIN_1 = {256 + index: byte for index, byte in enumerate(_INVISIBLE_BYTES)}
# A round trip allocates arrays of about 20 times the text size, in addition to the worker's cache.
_ROUND_TRIP_BYTES = 2**20


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_TO_LATIN_1).encode("latin-1")


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    added_tokens = settings["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_pieces, _ = split_into_pieces(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or settings.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or len(added_pieces) != len(added_tokens)
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers, such as GPT-2's, are supported"
        )


class ByteLevelBpe:
    """Byte-level BPE tokenizer built from a ``tokenizers`` JSON config. The library is used only for pre-tokenization."""

    def __init__(self, settings: dict) -> None:
        _check_supported(settings)
        vocabulary = {
            _token_to_bytes(token): token_id
            for token, token_id in settings["model"]["vocab"].items()
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in settings["model"]["merges"]
        )
        self.automaton = TokenAutomaton(
            vocabulary,
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in merges],
        )

        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        labels = {token_id: label for label, token_id in vocabulary.items()}
        labels |= {
            token_id: content.encode() for content, token_id in self._added.items()
        }
        self.labels = pa.array(
            [labels.get(token_id, b"") for token_id in range(max(labels) + 1)],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelBpe":
        """Load a tokenizer from a file on the driver. Executors do not need the file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        """Encode each text as token ids. Special tokens that appear literally in a text map to their own ids."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        encoded = []
        for text in texts:
            ids = []
            for part in self._around_added.split(text):
                if part in self._added:
                    ids.append(self._added[part])
                    continue
                for word, _ in pre_tokenize(part):
                    ids += self.automaton.encode(_token_to_bytes(word))
            encoded.append(ids)
        return encoded


def _decode_token_ids(labels: pa.Array, id_lists: pa.ListArray) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0))
    data, label_offsets = get_bytes_and_offsets(
        labels.take(pa.array(ids, mask=(ids < 0) | (ids >= len(labels))))
    )
    texts = binary_array(data, label_offsets[offsets]).to_numpy(zero_copy_only=False)
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode(docs: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Encode the full ``text`` into a ``token_ids`` column, matching the output of the ``tokenizers`` library.

    No tokens are inserted, truncated or padded. Null or empty text yields no ids, and rows are encoded independently.
    """
    encoder = worker_cached_encoder(
        docs.sparkSession, lambda: PieceCache(tokenizer.encode_each)
    )
    return docs.withColumn(
        "token_ids", batch_udf(docs.sparkSession, encoder, "array<int>")("text")
    )


def decode(
    rows: DataFrame, tokenizer: ByteLevelBpe, into: str = "decoded"
) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and add the text as the column named by ``into``.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode_udf = batch_udf(
        rows.sparkSession, partial(_decode_token_ids, tokenizer.labels), "string"
    )
    return rows.withColumn(into, decode_udf("token_ids"))


def encode_and_decode(
    docs: DataFrame,
    tokenizer: ByteLevelBpe,
    into: str = "decoded",
    as_bytes: bool = False,
) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two.

    With ``as_bytes``, the ids are packed as little-endian unsigned 32-bit integers for use in checksums.
    """
    encoder = worker_cached_encoder(
        docs.sparkSession, lambda: PieceCache(tokenizer.encode_each)
    )

    def round_trip_slice(texts: pa.Array) -> pa.StructArray:
        ids = encoder(texts)
        token_ids = (
            pack_token_ids(ids.values.to_numpy(), ids.offsets.to_numpy().astype(int))
            if as_bytes
            else ids
        )
        return struct_array(
            token_ids=token_ids, **{into: _decode_token_ids(tokenizer.labels, ids)}
        )

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        return pa.concat_arrays(
            [
                round_trip_slice(part)
                for part in slice_by_bytes(texts, _ROUND_TRIP_BYTES)
            ]
        )

    schema = f"token_ids {'binary' if as_bytes else 'array<int>'}, `{into}` string"
    return with_struct_fields(
        docs, batch_udf(docs.sparkSession, round_trip_batch, schema)("text")
    )
