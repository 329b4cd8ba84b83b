"""Convert texts to templates by replacing numbers, names and units with typed slots."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from pointframe.llm.batches import ColumnBatch
from pointframe.llm.bloom import BloomFilter
from pointframe.llm.texts import (
    DIGIT,
    SPACE,
    SYMBOL,
    TextBatch,
    class_table,
    hash_spans,
    hash_windows,
    lower_table,
    offsets,
    segment_ids,
    mix64,
    token_spans,
)

WORD, NUMBER, NAME, UNIT = range(4)

# Units of length, mass, volume, time, money and proportion. Spelt-out units also match with a plural "s".
_SPELT_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram tonne ton ounce pound milliliter millilitre liter litre pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso franc degree watt volt joule"""
_OTHER_UNITS = "mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml l sec min hr hrs mph yen usd eur gbp percent"
_UNITS = " ".join([_OTHER_UNITS, *(f"{unit} {unit}s" for unit in _SPELT_UNITS.split())])

# Common English sentence openers. These are never names, even if the benchmark only contains them capitalised.
_SENTENCE_OPENERS = """
    a an the i you he she it we they this that there each every if when then after before in on at for
    how what which who where why is are does do given suppose let find compute calculate solve"""

_OPERATOR_CODE_POINTS = [ord(symbol) for symbol in "+-−*×·/÷^=<>"]

WINDOW_COLUMNS = (
    "position int, template bigint, kinds array<tinyint>, fillers array<bigint>"
)


class Tokens:
    """Word and number tokens for a batch of texts, lowercased, stripped of punctuation and hashed into ``values``.

    ``signs`` encodes the arithmetic operators immediately before each token, or 0 if there are none.
    """

    def __init__(self, texts: Sequence[str]):
        batch = TextBatch([text.replace("ß", "ss") for text in texts])
        code_points = batch.points
        classes = class_table().take(batch.points)
        lowercased = lower_table().take(batch.points)
        after_digit = np.flatnonzero(classes[:-2] == DIGIT) + 1
        is_separator = np.isin(code_points[after_digit], [ord("."), ord(",")]) & (
            classes[after_digit + 1] == DIGIT
        )
        classes[after_digit[is_separator]] = DIGIT
        symbol_indices = np.flatnonzero(classes == SYMBOL)
        operator_indices = symbol_indices[
            np.isin(code_points[symbol_indices], _OPERATOR_CODE_POINTS)
        ]
        classes[symbol_indices] = SPACE
        starts, ends = token_spans(classes)
        is_upper = code_points != lowercased
        self.values = hash_spans(lowercased, starts, ends)
        self.owner = segment_ids(batch.split(starts))
        self.is_number = classes[starts] == DIGIT
        self.is_capitalised = is_upper[starts] & ~is_upper[starts + 1]
        self.signs = np.bincount(
            np.searchsorted(starts, operator_indices),
            code_points[operator_indices],
            len(starts) + 1,
        )[:-1].astype(np.uint64)


@cache
def _hash_words(words: str) -> np.ndarray:
    return Tokens([words]).values


def _window_keys(
    text_ids: np.ndarray,
    kinds: np.ndarray,
    values: np.ndarray,
    operators: np.ndarray,
    width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield window start indices and their template hashes.

    A slot-only window would match any numeric table, so it gets up to four more specific templates: one with its
    values, one with its arithmetic operators, and one per side with the nearest plain word and its distance.
    """
    is_word = kinds == WORD
    templates = hash_windows(np.where(is_word, values, kinds.astype(np.uint64)), width)
    words_before = offsets(is_word)
    has_word = words_before[width:] > words_before[:-width]
    yield np.flatnonzero(has_word), templates[has_word]
    if has_word.all():
        return
    slot_only = np.flatnonzero(~has_word)
    word_indices = np.flatnonzero(is_word)
    operators_before = offsets(operators != 0)
    yield slot_only, hash_windows(values, width)[slot_only]
    with_operators = slot_only[
        operators_before[slot_only + width] > operators_before[slot_only + 1]
    ]
    yield with_operators, templates[with_operators] + hash_windows(
        operators, max(width - 1, 1)
    )[with_operators + 1]
    for nearest in (words_before[slot_only] - 1, words_before[slot_only]):
        in_bounds = (nearest >= 0) & (nearest < len(word_indices))
        starts = slot_only[in_bounds]
        anchors = word_indices[nearest[in_bounds]]
        anchored_templates = templates[starts] + mix64(
            values[anchors] + (starts - anchors).view(np.uint64)
        )
        same_text = text_ids[starts] == text_ids[anchors]
        yield starts[same_text], anchored_templates[same_text]


@dataclass(frozen=True)
class TemplateExtractor:
    """Extracts sliding template windows of the given ``widths`` from texts.

    Names are identified from the benchmark's capitalisation. A word that appears uncapitalised anywhere in it is
    ``plain``. Its remaining ``capitalised`` words are names regardless of case, as is any other capitalised word.
    A copy of a benchmark item therefore gets the same template despite changes to sentence boundaries or casing.
    """

    plain: BloomFilter
    capitalised: BloomFilter
    widths: tuple[int, ...]

    def slots(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's text index, kind, value and operators. Consecutive names merge across any separator."""
        tokens = Tokens(texts)
        is_name = tokens.is_capitalised | self.capitalised.holds(tokens.values)
        candidates = tokens.values[is_name]
        is_name[is_name] = ~self.plain.holds(candidates) & ~pd.Index(candidates).isin(
            _hash_words(_SENTENCE_OPENERS)
        )
        kinds = is_name * np.int8(NAME)
        kinds[tokens.is_number] = NUMBER
        kinds[pd.Index(tokens.values).isin(_hash_words(_UNITS))] = UNIT
        continues_name = (
            (kinds == NAME)
            & (np.roll(kinds, 1) == NAME)
            & (np.diff(tokens.owner, prepend=-1) == 0)
        )
        starts = np.flatnonzero(~continues_name)
        return (
            tokens.owner[starts],
            kinds[starts],
            np.add.reduceat(tokens.values, starts),
            tokens.signs[starts],
        )

    def windows(
        self, texts: Sequence[str], template_filter: BloomFilter | None = None
    ) -> tuple[np.ndarray, ColumnBatch]:
        """Return each window's text index and ``WINDOW_COLUMNS``, optionally filtered by ``template_filter``."""
        text_ids, kinds, values, operators = self.slots(texts)
        is_slot = kinds != WORD
        results = []
        for width in self.widths:
            for starts, templates in _window_keys(
                text_ids, kinds, values, operators, width
            ):
                selected = (
                    np.arange(len(templates))
                    if template_filter is None
                    else np.flatnonzero(template_filter.holds(templates))
                )
                selected = selected[
                    text_ids[starts[selected]] == text_ids[starts[selected] + width - 1]
                ]
                token_indices = np.add.outer(starts[selected], np.arange(width)).ravel()
                results.append(
                    (
                        starts[selected],
                        templates[selected],
                        np.full(len(selected), width),
                        token_indices,
                    )
                )
        starts, templates, widths, token_indices = map(np.concatenate, zip(*results))
        bounds = offsets(widths).astype(np.int32)
        return text_ids[starts], {
            "position": starts - np.searchsorted(text_ids, text_ids[starts]),
            "template": templates.view(np.int64),
            "kinds": pa.ListArray.from_arrays(bounds, kinds[token_indices]),
            "fillers": pa.ListArray.from_arrays(
                bounds, (values[token_indices] * is_slot[token_indices]).view(np.int64)
            ),
        }
