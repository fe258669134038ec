"""Shingle sets, parity sketches and pigeonhole signatures for Jaccard similarity joins.

In a parity sketch, each shingle flips the bit indexed by its hash. Shingles shared by two sets cancel out, so
the Hamming distance between their sketches is at most the size of their symmetric difference. For a set of ``n``
shingles and a Jaccard similarity of at least ``t``, that is at most ``d = n (1 - t) / t``.

When split into parts, the sketches of similar sets therefore differ in at most ``d`` parts. If all sets sort their
parts in the same global order, similar sets share a part among their first ``d + 1`` (prefix filtering). These parts
are their *signatures*. Any order finds every pair; putting rare parts first avoids false candidates from boilerplate.

Sketches are only comparable when partitioned the same way, so set sizes are grouped into bands with one partitioning
each. A pair is compared in the band of its larger set. The sketch has 2**64 bits, which avoids accidental collisions
between parts at any corpus size. It is stored sparsely: a part is represented by the XOR of its set bits' indices.
"""

import numpy as np
import pyarrow as pa

from fleetlake.llm.arrays import (
    sizes_to_offsets,
    find_sorted,
    mix64,
    scale_hashes,
    expand_runs,
    is_run_start,
)
from fleetlake.llm.words import TokenizedTexts, hash_ngrams

# Maximum set size in each band.
_BAND_UPPER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(56))).astype(np.int64)
# Parts per allowed differing shingle, plus extra for small sets: enough for d + 1 parts to be non-empty.
_PARTS_PER_DIFFERENCE, _EXTRA_PARTS = 1.6, 48
_FOLDED_BITS_PER_SHINGLE = 8


class ShingleSets:
    """The distinct word shingles of each text in a batch, as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle yields a single
    shingle of all its words, and a text without words yields none.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, shingle_size: int, min_percent: int
    ) -> None:
        self._min_percent = min_percent
        words = TokenizedTexts(texts, lower=True)
        word_hashes = words.hashes()
        ngram_hashes = hash_ngrams(word_hashes, shingle_size)
        hashes_by_text = [
            (
                np.sort(ngram_hashes[start : end - shingle_size + 1])
                if end - start >= shingle_size
                else hash_ngrams(word_hashes[start:end], max(1, end - start))
            )
            for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
        ]
        text_indices = np.repeat(
            np.arange(len(hashes_by_text)), [len(hashes) for hashes in hashes_by_text]
        )
        hashes = np.concatenate(hashes_by_text)
        is_first = is_run_start(text_indices, hashes)
        self._owners = text_indices[is_first]
        self._hashes = hashes[is_first]
        self.sizes = np.bincount(self._owners, minlength=len(hashes_by_text))
        self._bounds = sizes_to_offsets(self.sizes)

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Return the exact Jaccard similarity of two sets, or 0 if it is below the threshold."""
        left, right = (
            self._hashes[self._bounds[idx] : self._bounds[idx + 1]]
            for idx in (left_idx, right_idx)
        )
        overlap = np.count_nonzero(find_sorted(left, right)[0])
        union = len(left) + len(right) - overlap
        return (
            overlap / union
            if overlap and 100 * overlap >= self._min_percent * union
            else 0.0
        )

    def folded_sketches(self) -> np.ndarray:
        """XOR-fold each set's sketch into a short row of 64-bit words. Folding never increases Hamming distance."""
        num_bits = 64 * (_FOLDED_BITS_PER_SHINGLE * int(self.sizes.mean()) // 64 + 1)
        flip_counts = np.zeros(len(self.sizes) * num_bits, np.uint8)
        np.add.at(
            flip_counts,
            self._owners * num_bits + scale_hashes(self._hashes, num_bits),
            np.uint8(1),
        )
        return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(self.sizes), -1)

    def may_be_similar(
        self, sketches: np.ndarray, query_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that pass the size and Hamming distance filters, nearest first."""
        distances = np.bitwise_count(sketches[candidates] ^ sketches[query_idx]).sum(
            axis=1, dtype=np.int64
        )
        query_size = self.sizes[query_idx]
        candidate_sizes = self.sizes[candidates]
        distances = np.maximum(distances, np.abs(candidate_sizes - query_size))
        within_bound = (100 + self._min_percent) * distances <= (
            100 - self._min_percent
        ) * (candidate_sizes + query_size)
        return candidates[within_bound][np.argsort(distances[within_bound])]

    def parts(self) -> "SketchParts":
        """Partition each set's sketch once per band that could contain a similar set of equal or larger size."""
        max_diff_ratio = (100 - self._min_percent) / self._min_percent
        first_band = np.searchsorted(_BAND_UPPER_BOUNDS, self.sizes)
        last_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, 100 * self.sizes // self._min_percent
        )
        text_indices, band_offsets = expand_runs(
            np.where(self.sizes > 0, last_band - first_band + 1, 0)
        )
        bands = first_band[text_indices] + band_offsets
        part_counts = (
            _BAND_UPPER_BOUNDS[bands] * max_diff_ratio * _PARTS_PER_DIFFERENCE
        ).astype(np.int64) + _EXTRA_PARTS
        prefix_lengths = (
            self.sizes[text_indices] * (100 - self._min_percent) // self._min_percent
            + 1
        )

        sketch_ids, positions = expand_runs(self.sizes[text_indices])
        bit_indices = self._hashes[self._bounds[text_indices][sketch_ids] + positions]
        part_starts = np.flatnonzero(
            is_run_start(sketch_ids, scale_hashes(bit_indices, part_counts[sketch_ids]))
        )
        sketch_ids = sketch_ids[part_starts]
        values = np.bitwise_xor.reduceat(bit_indices, part_starts)

        # Similar sketches with too few non-empty parts may match only on empty ones, so count those as one extra part.
        sparse_ids = np.flatnonzero(
            np.bincount(sketch_ids, minlength=len(text_indices)) < prefix_lengths
        )
        sketch_ids = np.append(sketch_ids, sparse_ids)
        values = np.append(values, np.zeros(len(sparse_ids), np.uint64))
        return SketchParts(
            values ^ mix64(bands + 1)[sketch_ids],
            sketch_ids,
            text_indices,
            prefix_lengths,
        )


class SketchParts:
    """The non-empty parts of partitioned sketches. Equal ``keys`` identify equal parts in the same band."""

    def __init__(
        self,
        keys: np.ndarray,
        sketch_ids: np.ndarray,
        text_indices: np.ndarray,
        prefix_lengths: np.ndarray,
    ) -> None:
        self.keys = keys
        self._cut = sketch_ids
        self._text_of_cut = text_indices
        self._needed_by_cut = prefix_lengths

    def signatures(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices in ascending order and their signatures. ``counts`` must never undercount a key.

        A part with a count of one uses a slot among the first ``d + 1``, but is omitted because it cannot match.
        """
        free_slots = self._needed_by_cut - np.bincount(
            self._cut[counts == 1], minlength=len(self._text_of_cut)
        )
        shared_parts = np.flatnonzero((counts > 1) & (free_slots[self._cut] > 0))
        shared_parts = shared_parts[
            np.lexsort(
                (self.keys[shared_parts], counts[shared_parts], self._cut[shared_parts])
            )
        ]
        sketch_ids, ranks = expand_runs(np.bincount(self._cut[shared_parts]))
        in_prefix = ranks < free_slots[sketch_ids]
        return (
            self._text_of_cut[sketch_ids[in_prefix]],
            self.keys[shared_parts[in_prefix]],
        )
