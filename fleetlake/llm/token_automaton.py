"""A deterministic finite automaton (DFA) that accepts exactly the token sequences byte-pair encoding can produce.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024. Arcs are labelled with
tokens. The initial DFA has one state with a self-loop per byte. Each merge of ``u`` and ``v`` is applied in order:

- for every path ``u v``, an arc ``uv`` is added with the same source and target;
- the arcs ``u`` are redirected to a copy of their target without the arc ``v`` (or ``uu``, if ``u`` equals ``v``).

Every word then matches exactly one path, whose labels are the word's encoding.

Two properties keep the transition table small. First, all arcs with the same label lead to the same state. Second, a
state that blocks ``v`` also blocks every token that later merges create by appending to ``v``, and tokens are ordered
so that these occupy contiguous columns. Each state's row is therefore stored as a short list of blocked ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence

_NONE = -1


def _merge_range(bounds: tuple[int, ...], start: int, end: int) -> tuple[int, ...]:
    """Return the union of ``[start, end)`` and the ranges in ``bounds``, a sorted tuple of starts and ends."""
    first = bisect_left(bounds, start)
    last = bisect_right(bounds, end)
    return (
        bounds[:first]
        + (start,) * (first % 2 == 0)
        + (end,) * (last % 2 == 0)
        + bounds[last:]
    )


def _assign_token_columns(
    byte_tokens: Sequence[int], merges: Sequence[tuple[int, int, int]], vocab_size: int
) -> tuple[array, array]:
    """Return each token's column and the end column of its extensions, which follow it in reverse merge order."""
    subtree_size = [1] * vocab_size
    extensions = defaultdict(list)
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
        extensions[left].append(merged)
    column = array("i", [_NONE]) * vocab_size
    subtree_end = array("i", [_NONE]) * vocab_size
    stack, next_column = list(byte_tokens), 0
    while stack:
        token = stack.pop()
        column[token], subtree_end[token] = (
            next_column,
            next_column + subtree_size[token],
        )
        next_column += 1
        stack.extend(reversed(extensions[token]))
    return column, subtree_end


class TokenAutomaton:
    """A BPE tokenization DFA compiled from a vocabulary that covers every byte and merges in priority order.

    Each merge must combine two existing tokens into a new one, as is the case for trained merge lists.
    """

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> None:
        defined = {bytes([byte]) for byte in range(256)}
        for left, right in merges:
            if left not in defined or right not in defined or left + right in defined:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} is out of order or makes a token again"
                )
            defined.add(left + right)
        if not defined <= vocabulary.keys():
            raise ValueError("the vocabulary lacks a byte or the result of a merge")

        vocab_size = max(vocabulary.values()) + 1
        merge_ids = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        labels = self._add_gadgets(
            [vocabulary[bytes([byte])] for byte in range(256)], merge_ids, vocab_size
        )
        self._index_labels(
            {
                label: vocabulary[label]
                for label in defined
                if vocabulary[label] in labels
            },
            vocab_size,
        )

    def _add_gadgets(
        self,
        byte_tokens: list[int],
        merges: list[tuple[int, int, int]],
        vocab_size: int,
    ) -> set[int]:
        """Build the transition table and return the tokens that label at least one arc."""
        self._column, pending_end = _assign_token_columns(
            byte_tokens, merges, vocab_size
        )
        target: dict[int, tuple[int, ...]] = dict.fromkeys(byte_tokens, ())
        for left, right, merged in merges:
            if (
                left in target
                and right in target
                and bisect_right(target[left], self._column[right]) % 2 == 0
            ):
                target[merged] = target[right]
                target[left] = _merge_range(
                    target[left], self._column[right], pending_end[right]
                )
            pending_end[left] = self._column[merged]

        # Rows are concatenated. Token t leads to the state whose row is _blocked[_row_start[t]:_row_end[t]].
        self._blocked = array("i")
        self._row_start, self._row_end = (
            array("i", [0]) * vocab_size,
            array("i", [0]) * vocab_size,
        )
        row_offsets: dict[tuple[int, ...], int] = {}
        for token, row in target.items():
            if row not in row_offsets:
                row_offsets[row] = len(self._blocked)
                self._blocked.extend(row)
            self._row_start[token], self._row_end[token] = row_offsets[
                row
            ], row_offsets[row] + len(row)
        return set(target)

    def _index_labels(self, tokens: Mapping[bytes, int], vocab_size: int) -> None:
        """Map every label prefix to the longest label that the prefix starts with."""
        self._longest: dict[bytes, int] = {}
        self._length, self._shorter = (
            array("i", [0]) * vocab_size,
            array("i", [_NONE]) * vocab_size,
        )
        for label, token in tokens.items():
            longest = _NONE
            for end in range(1, len(label) + 1):
                self._shorter[token] = longest
                longest = self._longest[label[:end]] = tokens.get(label[:end], longest)
            self._length[token] = len(label)

    def has_arc(self, prev_token: int, token: int) -> bool:
        """Return whether the state reached by ``prev_token`` has an arc labelled ``token``."""
        start = self._row_start[prev_token]
        return (
            bisect_right(
                self._blocked, self._column[token], start, self._row_end[prev_token]
            )
            - start
        ) % 2 == 0

    def _longest_label(self, word: bytes, start: int) -> int:
        end, longest = start + 1, self._longest
        while end < len(word) and word[start : end + 1] in longest:
            end += 1
        return longest[word[start:end]]

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids along the unique path that matches ``word``.

        Tries the longest match first and backtracks on failure. Only one path reaches any position in the word, so
        no position is entered twice and the running time is linear in the word length.
        """
        path: list[int] = []
        position = 0
        while position < len(word):
            token = self._longest_label(word, position)
            while token == _NONE or path and not self.has_arc(path[-1], token):
                if token == _NONE:
                    token = path.pop()
                    position -= self._length[token]
                token = self._shorter[token]
            path.append(token)
            position += self._length[token]
        return path
