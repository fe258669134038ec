"""Detects and masks personally identifiable information (PII) using only column expressions.

For each kind of PII, a regex finds candidate spans, a validator such as a checksum confirms them, and context words
raise or lower each span's score. Email addresses, IP addresses, payment cards and international phone numbers
always reach the default minimum score. Kinds that resemble ordinary numbers need a supporting context word nearby.

All patterns run in linear time without growing the stack, even on long runs of letters or digits: their quantifiers
are possessive, and they do not retry from the middle of a run that has already failed to match.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import let, null_to_empty

MIN_SCORE = 0.5

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.35, 0.2
# Context words indicating that a number is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "version|release|build|order|invoice|serial|tracking|isbn|sku|part|example"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _weighted_sum(digits: Column, term: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term(digit, position)`` over the digits, with position 0 at the rightmost digit."""
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, position: term(F.ascii(digit) - ord("0"), position),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value)


def is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(13, 19)
        & (_weighted_sum(digits, luhn_term) % 10 == 0),
    )


def is_iban(value: Column) -> Column:
    """Check for 15 to 34 characters equal to 1 mod 97, with the first four moved to the end and A-Z read as 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            F.when(code <= ord("9"), 10 * remainder + code - 48).otherwise(
                100 * remainder + code - 55
            )
            % 97
        )

    def is_valid(compact: Column) -> Column:
        rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
        return F.length(compact).between(15, 34) & (
            F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
        )

    return let(F.replace(value, F.lit(" ")), is_valid)


def is_cpf(value: Column) -> Column:
    """Validate a Brazilian taxpayer number: both mod-11 check digits match and the digits are not all identical."""

    def check_digit_matches(digits: Column, prefix_length: int) -> Column:
        total = _weighted_sum(
            F.left(digits, F.lit(prefix_length)),
            lambda digit, position: digit * (position + 2),
        )
        return total * 10 % 11 % 10 == F.substring(digits, prefix_length + 1, 1).cast(
            "int"
        )

    return let(
        _extract_digits(value),
        lambda d: ~d.rlike(r"^(.)\1*$")
        & check_digit_matches(d, 9)
        & check_digit_matches(d, 10),
    )


def is_ip_address(value: Column) -> Column:
    """Check that no octet exceeds 255."""
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII. Matches are leftmost and non-overlapping; those that fail ``confirm`` are dropped.

    ``score`` is the base score of a confirmed match, and ``context`` is a pattern for the words that raise it.
    ``hint`` is a cheap prefilter pattern: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    hint: str = "[0-9]"


_PHONE_CONTEXT_WORDS = "phone|telephone|tel|call|mobile|cell|fax|whatsapp|telefone?|teléfono|téléphone|celular"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.9,
        "e-?mail|mail|contact|write|correo|courriel",
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_ip_address,
        0.7,
        "ip|ipv4|host|server|client|login",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        is_card,
        0.8,
        "card|credit|debit|visa|mastercard|amex|cvv|tarjeta|carte|kreditkarte|cartão",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20(?![A-Z]{3})[A-Z0-9]{1,3})?)\b",
        is_iban,
        0.85,
        "iban|account|bank|transfer|konto|compte|cuenta|conta",
    ),
    Recognizer(
        "cpf",
        r"\b[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        is_cpf,
        0.85,
        "cpf|contribuinte|taxpayer",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
        0.4,
        "ssn|social security",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.(-])(?<![0-9]\x20)(?:\([0-9]{2,3}\)\x20?|[0-9]{2,3}[\x20.-])[0-9]{3,5}[\x20.-][0-9]{4}(?![\w-])",
        lambda value: F.length(_extract_digits(value)).between(10, 11),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array with ``combine``, starting from 0.

    Appending to an array copies it, so the ``n`` values are processed in chunks of about ``sqrt(n)``.
    """

    def scan_sequential(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_chunks(array: Column) -> Column:
        chunk_size = F.sqrt(F.size(array)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(0), chunk_size - 1),
            lambda i: F.slice(array, i * chunk_size + 1, chunk_size),
        )

    def scan_chunks(chunks: Column) -> Column:
        initial_values = scan_sequential(
            F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)),
            F.lit(0),
        )
        return let(
            initial_values,
            lambda initial: F.flatten(
                F.transform(
                    chunks,
                    lambda chunk, i: F.slice(
                        scan_sequential(chunk, initial[i]), 2, F.size(chunk)
                    ),
                )
            ),
        )

    return let(let(values, split_into_chunks), scan_chunks)


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's confirmed spans, deriving offsets from the lengths of the matches and gaps."""

    def contains_any(context: Column, words: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    def compute_score(context: Column) -> Column:
        boosted = recognizer.score + _SUPPORT * contains_any(
            context, recognizer.context
        )
        return F.round(
            F.least(boosted, F.lit(1.0))
            - _DOUBT * contains_any(context, _NEGATIVE_CONTEXT_WORDS),
            2,
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, i: Column, end: Column) -> Column:
            context_chars = F.lit(_CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[i], context_chars), F.left(gaps[i + 1], context_chars)
            )
            span = F.struct(
                F.lit(recognizer.kind),
                end - F.length(match),
                end,
                let(context, compute_score),
            )
            return F.when(recognizer.confirm(match), span)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        end_offsets = _prefix_scan(segment_lengths, lambda acc, length: acc + length)
        return let(
            end_offsets,
            lambda ends: F.transform(
                matches, lambda match, i: build_span(match, i, ends[i])
            ),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans.cast(_SPANS_SCHEMA)).otherwise(
            F.array()
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans as structs of ``kind``, ``start``, ``end`` and ``score``, ordered by recognizer, then start.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans of different kinds may overlap.
    """

    def run_recognizers(full_text: Column) -> Column:
        spans_by_hint = [
            F.when(
                full_text.rlike(hint),
                F.concat(
                    *(
                        _find_recognizer_spans(full_text, recognizer)
                        for recognizer in group
                    )
                ),
            )
            for hint, group in groupby(recognizers, lambda recognizer: recognizer.hint)
        ]
        return F.filter(
            F.flatten(F.array_compact(F.array(*spans_by_hint))),
            lambda span: span["score"] >= min_score,
        )

    return let(text, run_recognizers)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind, e.g. ``[EMAIL]``. Overlapping spans merge under the first label."""

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        bom = F.lit("\ufeff".encode("utf-32-be"))
        return F.decode(
            F.concat(bom, F.substring(utf32, 4 * start + 1, 4 * (end - start))),
            "UTF-32",
        )

    def build_masked_text(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def mask_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_utf32(utf32, prev_end, span["start"]), label),
            )

        suffix = slice_utf32(utf32, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, mask_segment), ""), suffix
        )

    def replace_spans(sorted_spans: Column) -> Column:
        running_max_ends = _prefix_scan(
            sorted_spans["end"], lambda acc, end: F.greatest(acc, end)
        )
        # UTF-32 is fixed-width, so taking a substring does not require scanning from the start of the text.
        encoded = F.encode(F.make_valid_utf8(text), "UTF-32")
        return let(
            encoded,
            lambda utf32: let(
                running_max_ends,
                lambda max_ends: build_masked_text(utf32, sorted_spans, max_ends),
            ),
        )

    spans_by_start = F.array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )
    return let(
        spans_by_start,
        lambda sorted_spans: F.when(
            F.size(sorted_spans) > 0, replace_spans(sorted_spans)
        ).otherwise(text),
    )


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column by running ``find_pii_spans`` on each row's ``text``. Null and empty texts have none."""
    return docs.withColumn(
        "spans", find_pii_spans(null_to_empty("text"), recognizers, min_score)
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in ``text``, preserving all rows and other columns. Null texts and texts without PII are unchanged."""
    return docs.withColumn(
        "text",
        mask_spans(
            F.col("text"), find_pii_spans(null_to_empty("text"), recognizers, min_score)
        ),
    )
