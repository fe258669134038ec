"""Numerical routines for interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1999).

N-grams are stored as the columns of an array with one row per field. For words ``u v w`` in a model, the fields are:

    trigram  model v u w        bigram  model v w        unigram  model w

Dropping the last field gives the context, and sorting groups all n-grams needed to predict the word after ``v``.
"""

import numpy as np

from fleetlake.llm.arrays import is_run_start

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def stack_ngram_fields(*fields: np.ndarray) -> np.ndarray:
    """Stack fields into an n-gram array, using int32 when all values fit."""
    needs_int64 = any(field.max(initial=0) >= 2**31 for field in fields)
    return np.stack(fields, dtype=np.int64 if needs_int64 else np.int32)


def drop_first_word(ngrams: np.ndarray) -> np.ndarray:
    """Drop the first word of each trigram or bigram."""
    return np.delete(ngrams, -2, axis=0)


def sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode n-grams as order-preserving integers. Leading fields are replaced by their rank to avoid overflow."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    for field in ngrams:
        radix = int(field.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= radix
        keys += field
    return keys


def sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their total counts. Without ``counts``, each occurrence counts once."""
    keys = sort_keys(ngrams)
    # Pre-aggregated n-grams arrive in sorted runs, which a stable sort only has to merge.
    order = np.argsort(keys, kind=None if counts is None else "stable")
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    del keys
    totals = (
        np.diff(run_starts, append=len(order))
        if counts is None
        else np.add.reduceat(counts[order], run_starts)
    )
    return ngrams.take(order[run_starts], axis=1), totals


def counts_of_counts(
    ngrams: np.ndarray, counts: np.ndarray, num_models: int
) -> np.ndarray:
    """Return the number of n-grams with a count of 1, 2, 3 and 4 for each model."""
    is_rare = counts <= 4
    return np.bincount(
        ngrams[0][is_rare] * 4 + counts[is_rare] - 1, minlength=4 * num_models
    ).reshape(num_models, 4)


def discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Estimate each model's discounts for counts of 1, 2 and 3+ from its ``counts_of_counts``."""
    counts = np.arange(1, 4)
    with np.errstate(all="ignore"):
        base_discount = count_freqs[:, :1] / (
            count_freqs[:, :1] + 2 * count_freqs[:, 1:2]
        )
        estimates = (
            counts
            - (counts + 1) * base_discount * count_freqs[:, 1:] / count_freqs[:, :3]
        )
    is_valid = ((estimates > 0) & (estimates < counts)).all(axis=1, keepdims=True)
    return np.where(is_valid, estimates, _FALLBACK_DISCOUNTS)


class UnigramModel:
    """The lowest-order distribution. Stores only per-model aggregates; callers supply the count of each scored word.

    ``count_freqs`` holds the number of words with a count of 1, 2, 3, 4 and 5+ for each model. ``totals`` holds the
    sums of the counts, and ``vocab_sizes`` the vocabulary sizes.
    """

    def __init__(
        self, count_freqs: np.ndarray, totals: np.ndarray, vocab_sizes: np.ndarray
    ) -> None:
        self._taken = np.pad(discounts(count_freqs[:, :4]), ((0, 0), (1, 0)))
        self._totals = np.maximum(totals, 1)
        backoff_weights = (self._taken[:, [1, 2, 3, 3, 3]] * count_freqs).sum(
            axis=1
        ) / self._totals
        self._unseen = np.where(totals > 0, backoff_weights, 1) / vocab_sizes

    def probabilities(self, model_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return word probabilities given their continuation ``counts`` (the number of distinct preceding words)."""
        return (counts - self._taken[model_ids, np.minimum(counts, 3)]) / self._totals[
            model_ids
        ] + self._unseen[model_ids]


def _edges(nodes: np.ndarray, word_ids: np.ndarray) -> tuple[np.ndarray, np.int64]:
    """Return an edge key per (node, word) pair and the radix. Each node's last key is reserved for larger word ids."""
    radix = np.int64(word_ids.max(initial=0)) + 2
    edges = np.multiply(nodes, radix, dtype=np.int64)
    edges += word_ids
    return edges, radix


def _find_sorted_by_run(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``keys`` and in the sorted ``table``, searching once per run of equal keys."""
    is_first = is_run_start(keys)
    positions = np.minimum(np.searchsorted(table, keys[is_first]), len(table) - 1)[
        np.cumsum(is_first) - 1
    ]
    found = np.flatnonzero(table[positions] == keys) if len(table) else positions[:0]
    return found, positions[found]


class NgramTrie:
    """A trie over sorted n-grams of one order. The input must include all n-grams of each context it contains.

    Trigrams use raw counts. Bigrams use continuation counts (the number of distinct preceding words).
    """

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, model_discounts: np.ndarray
    ) -> None:
        self._layers = []
        self._counts = counts
        self._discounts = model_discounts
        context_starts = self._add_layers(ngrams)
        self._totals = np.add.reduceat(counts, context_starts, dtype=np.int64)
        self._passed_on = (
            np.add.reduceat(self._taken(ngrams[0], counts), context_starts)
            / self._totals
        )

    def _add_layers(self, ngrams: np.ndarray) -> np.ndarray:
        """Build the trie and return the start offset of each context's n-grams."""
        nodes = ngrams[0]
        for field in ngrams[1:-1]:
            edges, radix = _edges(nodes, field)
            is_first = is_run_start(edges)
            self._layers.append((edges[is_first], radix))
            nodes = np.cumsum(is_first, out=edges)
            nodes -= 1
        self._layers.append(_edges(nodes, ngrams[-1]))
        return np.flatnonzero(is_first)

    def _taken(self, model_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._discounts[model_ids, np.minimum(counts, 3) - 1]

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return n-gram probabilities interpolated with the next lower order. Unseen contexts back off entirely."""
        matched = np.arange(len(lower_order_probs))
        nodes = ngrams[0].astype(np.int64)
        for field, (edges, radix) in zip(ngrams[1:], self._layers):
            context_matched, contexts = matched, nodes
            found, nodes = _find_sorted_by_run(
                edges, contexts * radix + np.minimum(field[context_matched], radix - 1)
            )
            matched = context_matched[found]
        probabilities = lower_order_probs.copy()
        probabilities[context_matched] *= self._passed_on[contexts]
        counts = self._counts[nodes]
        probabilities[matched] += (
            counts - self._taken(ngrams[0][matched], counts)
        ) / self._totals[contexts[found]]
        return probabilities
