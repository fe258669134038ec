"""Document fingerprints based on closed syncmers, implemented with native column expressions only.

See Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers", 2021. A k-mer, here ``k``
consecutive words, is a closed syncmer if its first or last s-mer has the smallest hash. Selection depends only on
the k-mer, so a passage yields the same anchors regardless of the surrounding text. At least one of any ``k - s``
consecutive k-mers is selected, so texts that share ``2k - s - 1`` consecutive words share an anchor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, as_column
from fleetlake.llm.frames import let

# Thai, Lao, Chinese and Japanese are written without spaces; each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u2E80-\u9FFF"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]++|[{_UNSPACED_SCRIPT_RANGES}]"


def syncmers(text: ColumnOrName, k: int = 5, s: int = 2) -> Column:
    """Return a text's anchors in order, as structs of the k-mer's ``hash`` and its zero-based word ``position``.

    A text too short to contain a syncmer gets a single anchor covering all its words. Null is treated as empty.
    """
    if not 0 < s < k:
        raise ValueError("s must lie between 0 and k")

    def make_anchor(hash_value: Column, position: Column) -> Column:
        return F.struct(hash_value.alias("hash"), position.alias("position"))

    def get_window(values: Column, start: Column, length: int) -> list[Column]:
        return [
            F.get(values, start + offset if offset else start)
            for offset in range(length)
        ]

    def is_closed_syncmer(smers: Column, start: Column) -> Column:
        first, *inner, last = get_window(smers, start, k - s + 1)
        return (
            F.least(first, last) <= F.least(*inner, F.lit(2**63 - 1))
            if inner
            else F.lit(True)
        )

    def select_anchors(words: Column) -> Column:
        smers = F.transform(
            words, lambda _, start: F.xxhash64(*get_window(words, start, s))
        )
        starts = F.sequence(F.lit(0), F.size(words) - k)
        selected = let(
            smers,
            lambda hashes: F.filter(
                starts, lambda start: is_closed_syncmer(hashes, start)
            ),
        )
        anchors = F.transform(
            selected,
            lambda start: make_anchor(F.xxhash64(*get_window(words, start, k)), start),
        )
        fallback = F.array(make_anchor(F.xxhash64(words), F.lit(0)))
        anchors_or_null = F.when(F.size(words) >= k, anchors)
        return let(
            anchors_or_null,
            lambda arr: F.when(F.size(arr) > 0, arr).otherwise(fallback),
        )

    words = F.regexp_extract_all(
        F.coalesce(as_column(text), F.lit("")), F.lit(_WORD_PATTERN), 0
    )
    return let(F.transform(words, lambda word: F.xxhash64(word)), select_anchors)


def add_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "anchors",
    k: int = 5,
    s: int = 2,
) -> DataFrame:
    """Add the ``syncmers`` of each full text. Rows are processed independently, and equal texts get equal anchors."""
    return docs.withColumn(output_col, syncmers(text_col, k, s))


def digest(anchors: ColumnOrName) -> Column:
    """Return a fingerprint's SHA-256 hex digest, which is equal for texts with the same anchors in the same order."""
    return F.sha2(as_column(anchors)["hash"].cast("string"), 256)


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' distinct anchor hashes, from 0 to 1."""
    left_hashes = as_column(left)["hash"]
    right_hashes = as_column(right)["hash"]
    return F.size(F.array_intersect(left_hashes, right_hashes)) / F.size(
        F.array_union(left_hashes, right_hashes)
    )


def matching_positions(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Align two fingerprints, returning structs of the ``left`` and ``right`` word positions of each shared anchor.

    Matches are sorted by ``left``, so a shared passage appears as a run with a constant offset. A repeated anchor
    is matched once, pairing its last position on the left with its first on the right.
    """

    def tag_side(anchors: ColumnOrName, side: int) -> Column:
        return F.transform(
            anchors,
            lambda a: F.struct(
                a["hash"].alias("hash"),
                F.lit(side).alias("side"),
                a["position"].alias("at"),
            ),
        )

    def match_adjacent(sorted_anchors: Column) -> Column:
        def match_next(anchor: Column, index: Column) -> Column:
            next_anchor = F.get(sorted_anchors, index + 1)
            is_match = (anchor["hash"] == next_anchor["hash"]) & (
                anchor["side"] < next_anchor["side"]
            )
            return F.when(
                is_match,
                F.struct(anchor["at"].alias("left"), next_anchor["at"].alias("right")),
            )

        return F.sort_array(F.array_compact(F.transform(sorted_anchors, match_next)))

    return let(
        F.sort_array(F.concat(tag_side(left, 0), tag_side(right, 1))), match_adjacent
    )
