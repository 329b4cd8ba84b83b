"""Detect and mask PII row by row, using only Spark SQL functions and no shuffle.

A regular expression finds candidate spans, a validator (Luhn, mod 97, value ranges) checks them, and context words
raise or lower the score. Matching and offset computation stay near linear, even on long or adversarial input.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    flatten,
    forall,
    format_string,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from pointframe.llm.frames import with_derived_columns

CHARS_BEFORE, CHARS_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, 0.25
NEGATIVE_CONTEXT_WORDS = (
    "example|sample|dummy|test|version|isbn|serial|order|invoice|tracking|sku"
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of a non-empty int array from 0. Uses blocks because each append copies the array."""
    block_size = ceil(sqrt(size(values))).cast("int")

    def reduce_array(array: Column) -> Column:
        return aggregate(array, lit(0), lambda acc, value: combine(acc, value))

    def scan_block(block: Column, initial: Column) -> Column:
        return aggregate(
            block,
            F.array(initial),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
            lambda acc: F.slice(acc, 2, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        return _let(
            transform(blocks, reduce_array),
            lambda totals: transform(
                blocks,
                lambda block, i: scan_block(block, reduce_array(F.slice(totals, 1, i))),
            ),
        )

    blocks = transform(
        sequence(lit(1), size(values), block_size),
        lambda start: F.slice(values, start, block_size),
    )
    return flatten(_let(blocks, scan_blocks))


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: length(_extract_digits(match)).between(min_digits, max_digits)


def passes_luhn(number: Column) -> Column:
    """Check whether the digits of ``number`` end in a valid Luhn check digit."""
    digits = regexp_extract_all(reverse(number), lit("[0-9]"), 0)
    weighted = transform(digits, lambda digit, i: digit.cast("int") * (i % 2 + 1))
    return (
        aggregate(
            weighted, lit(0), lambda total, n: total + when(n > 9, n - 9).otherwise(n)
        )
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN has valid check digits (ISO 7064)."""
    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    values = transform(
        regexp_extract_all(rotated, lit("[A-Z0-9]"), 0),
        lambda c: conv(c, 36, 10).cast("int"),
    )
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _is_valid_ipv4(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of PII. Matches are leftmost and non-overlapping, and must pass ``valid``.

    ``context`` lists words that raise the score. ``hint`` is a prefilter pattern: texts without it are skipped.
    A ``fallback`` detector's spans are only reported where no other span covers them.
    """

    kind: str
    pattern: str
    score: float
    context: str
    valid: Callable[[Column], Column] = isnotnull
    hint: str = "[0-9]"
    fallback: bool = False


_CARD_WORDS = "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"
_PHONE_WORDS = "phone|tel|telephone|call|mobile|cell|fax|telefon"

# These score high enough to pass the default threshold in any context. The lookbehinds and possessive quantifiers
# don't change what matches; they avoid backtracking and deep recursion on long runs of characters.
CORE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|contact|write|courriel|correo",
        hint="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.8,
        "ip|address|host|server|client|login",
        _is_valid_ipv4,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _CARD_WORDS,
        lambda match: _digit_count_validator(16, 19)(match) & passes_luhn(match),
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.8,
        _PHONE_WORDS,
        _digit_count_validator(8, 15),
    ),
)
DETECTORS = (
    *CORE_DETECTORS,
    Detector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.8,
        "iban|account|bank|transfer|konto|compte|cuenta",
        passes_mod_97,
    ),
    Detector(
        "ssn",
        r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b",
        0.35,
        "ssn|social security",
    ),
    # Fallbacks for shorter card and phone formats, and for numbers next to other digits that the core patterns consume.
    Detector(
        "listed_card",
        r"\b\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}\b",
        0.55,
        _CARD_WORDS,
        passes_luhn,
        fallback=True,
    ),
    Detector(
        "short_card",
        r"\b[0-9]{4}([ -]?)[0-9]{6}\1[0-9]{3,5}\b",
        0.35,
        _CARD_WORDS,
        passes_luhn,
        fallback=True,
    ),
    Detector(
        "area_phone",
        r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b",
        0.55,
        _PHONE_WORDS,
        fallback=True,
    ),
    Detector(
        "local_phone",
        r"\b[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}\b",
        0.3,
        _PHONE_WORDS,
        fallback=True,
    ),
)


def _spans_or_empty(values: Column, build_spans: Callable[[Column], Column]) -> Column:
    """Return ``build_spans(values)``, or an empty span array if ``values`` is empty or null."""
    return _let(
        values,
        lambda bound: when(size(bound) > 0, build_spans(bound)).otherwise(
            F.array().cast(_SPANS_TYPE)
        ),
    )


def _score_match(detector: Detector, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(CHARS_BEFORE)), left(after, lit(CHARS_AFTER))
    )
    has_positive, has_negative = (
        context.rlike(rf"(?i)\b(?:{words})\b").cast("int")
        for words in (detector.context, NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(
        least(detector.score + SUPPORT * has_positive - DOUBT * has_negative, lit(1.0)),
        2,
    )


def _detect_spans(text: Column, detector: Detector) -> Column:
    """Return a span per match, with a null score if invalid. Offsets and context come from the gaps between matches."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        end_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(
            _let(end_deltas, lambda bound: _prefix_scan(bound, operator.add)),
            lambda end, i: struct(
                lit(detector.kind).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                when(
                    detector.valid(matches[i]),
                    _score_match(detector, gaps[i], gaps[i + 1]),
                ).alias("score"),
            ),
        )

    all_matches = regexp_extract_all(text, lit(detector.pattern), 0)
    return _spans_or_empty(
        all_matches,
        lambda matches: _let(
            split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        ),
    )


def _sorted_by(spans: Column, *keys: Callable[[Column], Column]) -> Column:
    keyed = transform(
        spans,
        lambda span: struct(F.array(*(key(span) for key in keys)), span.alias("span")),
    )
    return sort_array(keyed)["span"]


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, then the overall maximum. Spans must be sorted by start."""
    return array_prepend(
        _let(spans["end"], lambda ends: _prefix_scan(ends, greatest)), 0
    )


def find_pii_spans(
    text: Column, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> Column:
    """Return the PII spans in the full text as an array of (``kind``, ``start``, ``end``, ``score``).

    Offsets are zero-based, in code points, with exclusive ends. Spans follow the order of ``detectors``, then start
    offset; spans of different kinds may overlap. Null or empty text returns an empty array.
    """
    kinds = lit([detector.kind for detector in detectors])
    fallback_kinds = [detector.kind for detector in detectors if detector.fallback]
    candidates = []
    for hint in dict.fromkeys(detector.hint for detector in detectors):
        spans = concat(
            *(
                _detect_spans(text, detector)
                for detector in detectors
                if detector.hint == hint
            )
        )
        candidates.append(
            when(text.rlike(hint), spans).otherwise(F.array().cast(_SPANS_TYPE))
        )

    def detector_rank(span: Column) -> Column:
        return array_position(kinds, span.kind)

    def drop_covered_fallbacks(spans: Column) -> Column:
        return _let(
            _running_max_ends(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: (span.end > max_ends[i])
                | ~span.kind.isin(fallback_kinds),
            ),
        )

    valid_spans = F.filter(concat(*candidates), lambda span: span.score >= min_score)
    sorted_spans = _sorted_by(
        valid_spans, lambda span: span.start, lambda span: -span.end, detector_rank
    )
    return _sorted_by(
        _spans_or_empty(sorted_spans, drop_covered_fallbacks),
        detector_rank,
        lambda span: span.start,
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``. Overlapping spans are merged."""

    def replace_spans(
        sorted_spans: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing needs no scan. Prepend a BOM because the decoder strips one leading BOM.
            sliced = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), sliced), "UTF-32")

        def mask_segment(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span.kind))
            return when(
                span.start >= max_ends[i],
                concat(slice_text(max_ends[i], span.start), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, mask_segment), ""), suffix)

    def mask(sorted_spans: Column) -> Column:
        inputs = struct(
            _running_max_ends(sorted_spans).alias("reach"),
            encode(make_valid_utf8(text), "UTF-32").alias("wide"),
        )
        masked_text = _let(
            inputs, lambda bound: replace_spans(sorted_spans, bound.reach, bound.wide)
        )
        return when(size(sorted_spans) > 0, masked_text).otherwise(text)

    return _let(
        _sorted_by(spans, lambda span: span.start, lambda span: -span.end), mask
    )


def mask_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Mask the spans that ``find_pii_spans`` detects in the ``text`` column.

    All rows are kept, including duplicates. Null texts, texts without detected PII and other columns are unchanged.
    """
    text = col("text").cast("string")
    return with_derived_columns(
        docs,
        find_pii_spans(text, detectors, min_score),
        lambda spans: {"text": mask_spans(text, spans)},
    )
