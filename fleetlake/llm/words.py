"""Splits a batch of texts into words and hashes them, without allocating a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlake.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    sizes_to_offsets,
    list_array,
    mix64,
    get_bytes_and_offsets,
    expand_runs,
    whole,
)

# Word separator sets. Non-ASCII characters are always part of a word.
WHITE_SPACE = string.whitespace
NON_ALPHANUMERIC_ASCII = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``.
    ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: str = WHITE_SPACE,
        lower: bool = False,
    ) -> None:
        padded_texts = pc.binary_join_element_wise(
            "", whole(texts).cast(pa.string()).fill_null(""), " "
        )
        data, text_offsets = get_bytes_and_offsets(padded_texts)
        # Trailing padding terminates the last word and lets ``eight_bytes`` read past it safely.
        self.data = data.tobytes() + b" " * 8
        if lower:
            self.data = self.data.lower()
        in_word = np.frombuffer(
            self.data.translate(
                bytes(chr(byte) not in separators for byte in range(256))
            ),
            bool,
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def eight_bytes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read slices of ``data`` as little-endian uint64 values, truncating each to its first eight bytes."""
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each full word. Different seeds give independent hashes."""

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return mix64(
                self.eight_bytes(starts, bytes_left)
                ^ (bytes_left + (seed << 32)).view(np.uint64) * GOLDEN_GAMMA
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        run_idx, chunk_idx = expand_runs(n_extra_chunks)
        word_idx = long_word_idx[run_idx]
        offsets = 8 * (chunk_idx + 1)
        extra_hashes = hash_chunks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_word_idx] += np.add.reduceat(
            extra_hashes, sizes_to_offsets(n_extra_chunks)[:-1]
        )
        return hashes

    def spelled(self, word_idx: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the words at ``word_idx``, or of all words by default."""
        words_and_gaps = binary_array(self.data, np.append(self._edges, len(self.data)))
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if word_idx is None else word_idx)
        )

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_idx, side="right") - 1

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(sizes_to_offsets(mask)[self.bounds])

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``mask`` in each text with single spaces."""
        words = self.spelled(np.flatnonzero(mask)).cast(pa.string(), safe=False)
        return pc.binary_join(
            list_array(words, sizes_to_offsets(self.count_by_text(mask))), " "
        )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of each n-gram, indexed by its first word. N-grams that cross text boundaries are included."""
    n_ngrams = max(0, len(word_hashes) - ngram_size + 1)
    hashes = word_hashes[:n_ngrams].copy()
    for offset in range(1, ngram_size):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + n_ngrams]
    return mix64(hashes)
