"""Tokenizes batches of texts by encoding each distinct piece of text only once.

Words repeat throughout a corpus, so nearly all tokenizer work can be cached. Texts are split only where the GPT-2
and CLIP families of pre-tokenizers always split: before whitespace that follows non-whitespace, and between
an ASCII letter or digit and common punctuation. Pieces may still contain several words; the tokenizer splits them.
"""

import string
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from fleetlake.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    list_array,
    get_bytes_and_offsets,
    release_free_memory,
)

PieceEncoder = Callable[[list[str]], Sequence[Sequence[int]]]
TextEncoder = Callable[[pa.Array], pa.ListArray]

_OTHER, _ALPHANUMERIC, _SPACE, _PUNCTUATION = range(4)
_CHAR_CLASSES = {
    **dict.fromkeys(string.ascii_letters + string.digits, _ALPHANUMERIC),
    **dict.fromkeys(string.whitespace, _SPACE),
    **dict.fromkeys('.,;:!?")#$%&*', _PUNCTUATION),
}
_BYTE_TO_CHAR_CLASS = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

_CACHE_BYTES = 64 * 2**20
_PIECE_BATCH_SIZE = 2**13


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pieces and return it with each text's offsets into that array."""
    data, text_offsets = get_bytes_and_offsets(texts.fill_null(""))
    char_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    before = char_classes[:-1]
    after = char_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (after == _SPACE) & (before != _SPACE) | (
        after == _PUNCTUATION
    ) & (before == _ALPHANUMERIC)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2].astype(np.int64) << 8 | data[after_multibyte - 1],
        _UNICODE_SPACE_SUFFIXES,
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def token_ids_to_arrow(token_ids: Sequence[Sequence[int]]) -> pa.ListArray:
    """Convert lists of token ids to an Arrow list array."""
    sizes = np.fromiter(map(len, token_ids), np.int64, len(token_ids))
    return list_array(
        np.fromiter(chain.from_iterable(token_ids), np.int32, sizes.sum()),
        sizes_to_offsets(sizes),
    )


class PieceCache:
    """Encodes texts, calling ``encode_pieces`` only on cache misses. The cache resets once it exceeds ``max_bytes``."""

    def __init__(
        self, encode_pieces: PieceEncoder, max_bytes: int = _CACHE_BYTES
    ) -> None:
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        self._pool = pa.default_memory_pool()
        self._forget()

    def __del__(self) -> None:
        # Arrow's pool would otherwise retain memory that the worker's next job may need for numpy.
        self._pieces = self._ids = None
        self._pool.release_unused()

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_binary()), token_ids_to_arrow(
            []
        )

    def _places(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any that are missing."""
        input_indices = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))

        new_pieces = distinct_pieces.take(misses)
        decoded = [
            piece.decode(errors="replace")
            for piece in new_pieces.to_numpy(zero_copy_only=False)
        ]
        batches = (
            decoded[start : start + _PIECE_BATCH_SIZE]
            for start in range(0, len(new_pieces), _PIECE_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(token_ids_to_arrow(self._encode_pieces(batch)) for batch in batches),
            ]
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return cache_indices

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        pieces, piece_offsets = split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        token_ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return list_array(token_ids.values, token_ids.offsets.to_numpy()[piece_offsets])


def worker_cached_encoder(
    spark: SparkSession, encoder_factory: Callable[[], TextEncoder]
) -> TextEncoder:
    """Return an encoder that is created once per Python worker and reused, with its cache, across tasks."""
    # Each worker unpickles a broadcast value once, so each gets its own dictionary.
    worker_state = spark.sparkContext.broadcast({})

    def encode(texts: pa.Array) -> pa.ListArray:
        if "encoder" not in worker_state.value:
            release_free_memory()
            worker_state.value["encoder"] = encoder_factory()
        return worker_state.value["encoder"](texts)

    return encode
