"""Brute-force reference implementations of the operators in plain Python."""

import hashlib
import re
import string
import struct
from collections import Counter, defaultdict

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words, length):
    return list(zip(*(words[offset:] for offset in range(length))))


def shingles(text, length=5):
    words = split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return set(ngrams(words, min(length, len(words))))


def find_near_duplicate_groups(docs, length=5, threshold_percent=80):
    """Cluster (id, text) pairs by exact Jaccard similarity and return (doc_id, n_shingles, component_id) for each."""
    shingle_sets = [shingles(text, length) for _, text in docs]
    inverted_index = defaultdict(list)
    components = [{row} for row in range(len(docs))]
    for row, doc_shingles in enumerate(shingle_sets):
        for other, overlap in Counter(
            other for shingle in doc_shingles for other in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= threshold_percent
                * (len(doc_shingles) + len(shingle_sets[other]) - overlap)
                and components[row] is not components[other]
            ):
                merged = components[row] | components[other]
                for member in merged:
                    components[member] = merged
        for shingle in doc_shingles:
            inverted_index[shingle].append(row)
    return [
        (
            doc_id,
            len(shingle_sets[row]),
            min(
                (docs[m][0] for m in components[row] if docs[m][0] is not None),
                default=None,
            ),
        )
        for row, (doc_id, _) in enumerate(docs)
    ]


def remove_duplicate_spans(docs, length=13):
    """Return (doc_id, n_words, n_removed, deduplicated text) for each (id, text) pair."""
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in docs
    ]
    min_rank_by_ngram = {}
    for rank, _, words in ranked_docs:
        for ngram in ngrams(words, length):
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    results = []
    for rank, doc_id, words in ranked_docs:
        starts = [
            start
            for start, ngram in enumerate(ngrams(words, length))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(length)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return results


def find_benchmark_matches(docs, items, length=13):
    """Return (doc_id, n_words, hit positions, item ids as sorted strings, contaminated) for each (id, text) pair."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_TABLE),
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in ngrams(tokenize(text), min(length, len(tokenize(text)))):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        item_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def _extract_digits(value):
    return [int(character) for character in value if character in string.digits]


def _passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


_BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_base_pii_spans(text):
    """Return (kind, start, end) for each email, IP address, card and phone number, using the unoptimised patterns."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
