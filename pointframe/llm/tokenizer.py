"""Batch wrappers for tokenizers from the ``tokenizers`` and ``sentencepiece`` libraries.

All return the same ids as the underlying library without added special tokens, truncation or padding. A
*definition* is the content of a tokenizer file: JSON text, or the bytes of a SentencePiece model.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, normalizers

from pointframe.llm.texts import DIGIT, LETTER, SPACE, SYMBOL, TextBatch, offsets

DEFAULT_FILE = "word_bpe_49k.json"
CACHED_WORDS = 400_000
CACHED_WORD_BYTES = 64

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_UNSEEN = 255

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + n for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}


def bytes_to_unicode(word: bytes) -> str:
    """Map each byte to the character that represents it in a byte-level vocabulary."""
    return word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def read_definition(path: str | os.PathLike | None = None) -> str | bytes:
    """Read a definition from a ``.json`` or ``.model`` file. Defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    if file.suffix not in (".json", ".model"):
        raise ValueError(
            f"{file} is neither a .json file of tokenizers nor a .model file of sentencepiece"
        )
    return (
        file.read_bytes()
        if file.suffix == ".model"
        else file.read_text(encoding="utf-8")
    )


def broadcast_tokenizer(
    spark: SparkSession, path: str | os.PathLike | None = None
) -> Broadcast[str | bytes]:
    """Broadcast the result of ``read_definition`` to the executors. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(read_definition(path))


@dataclass(frozen=True)
class Words:
    """Texts pre-tokenized into words. Special tokens split a text into segments, and words never span segments."""

    data: np.ndarray
    """The concatenated UTF-8 bytes of all words."""
    word_bounds: np.ndarray
    stretch_bounds: np.ndarray
    """Segment boundaries. Like ``word_bounds``, these are offsets into ``data``."""
    specials: list[list[str]]
    """For each text, the special tokens between its segments."""

    def text_bounds(self) -> np.ndarray:
        """Return the start offset of each text in ``data``, followed by the final end offset."""
        return self.stretch_bounds[
            offsets([len(tokens) + 1 for tokens in self.specials])
        ]


class SentencePieceTokenizer:
    """Wrapper for any SentencePiece model. Special tokens that appear literally are treated as ordinary text."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_proto=definition)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as a uint32 array of token ids."""
        return [np.array(self._library.encode(text), np.uint32) for text in texts]


class JsonTokenizer:
    """Wrapper for any ``tokenizers`` tokenizer. Special tokens that appear literally are encoded as their own ids."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._special_ids = {
            token.content: n
            for n, token in self._library.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def _spelt_words(self, segment: str) -> list[str]:
        normalised = (
            self._library.normalizer.normalize_str(segment)
            if self._library.normalizer
            else segment
        )
        return (
            [
                word
                for word, _ in self._library.pre_tokenizer.pre_tokenize_str(normalised)
            ]
            if normalised
            else []
        )

    def cut(self, texts: Sequence[str]) -> Words:
        """Normalise the texts and pre-tokenize them into words. Requires a byte-level tokenizer."""
        split_texts = [self._special.split(text) for text in texts]
        segments = [
            self._spelt_words(segment)
            for parts in split_texts
            for segment in parts[::2]
        ]
        words = [word for segment in segments for word in segment]
        data = np.frombuffer(
            "".join(words).translate(_CODE_POINT_TO_BYTE).encode("latin-1"), np.uint8
        )
        word_bounds, segment_offsets = (
            offsets([len(item) for item in items]) for items in (words, segments)
        )
        return Words(
            data,
            word_bounds,
            word_bounds[segment_offsets],
            [parts[1::2] for parts in split_texts],
        )

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as a uint32 array of token ids."""
        return [
            np.array(
                self._library.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in texts
        ]


class WordTokenizer(JsonTokenizer):
    """Fast path for BPE tokenizers that lowercase text and encode each word, digit and punctuation run separately.

    Pre-tokenization is vectorized. Character classes and per-word ids are looked up in the library once and cached.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._lower = np.zeros(sys.maxunicode + 1, np.uint32)
        self._known_words: dict[bytes, bytes] = {}

    def _composed(self, text: str) -> str:
        """Normalise the text so it can be lowercased per character; only İ expands to two characters."""
        is_normalised = unicodedata.is_normalized("NFC", text) and "İ" not in text
        return text if is_normalised else self._library.normalizer.normalize_str(text)

    def _learn_character(self, code_point: int) -> None:
        """Cache the lowercase form and class from the library, whose Unicode version may differ from Python's."""
        lower = normalizers.Lowercase().normalize_str(chr(code_point))
        split = self._library.pre_tokenizer.pre_tokenize_str
        run_class = LETTER if len(split(f"a{lower}")) == 1 else SYMBOL
        self._lower[code_point], self._classes[code_point] = (
            ord(lower),
            (SPACE, run_class, DIGIT)[len(split(2 * lower))],
        )

    def _lowered(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        classes = self._classes.take(code_points)
        if (unseen := classes == _UNSEEN).any():
            for code_point in np.unique(code_points[unseen]):
                self._learn_character(code_point)
            classes = self._classes.take(code_points)
        return self._lower.take(code_points), classes

    def cut(self, texts: Sequence[str]) -> Words:
        """Normalise the texts and pre-tokenize them into words."""
        split_texts = [self._special.split(text) for text in texts]
        batch = TextBatch(
            [self._composed(segment) for parts in split_texts for segment in parts[::2]]
        )
        code_points, classes = self._lowered(batch.points)
        is_word_start = (np.diff(classes, prepend=np.uint8(SPACE)) != 0) | (
            classes == DIGIT
        )
        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for contraction in _CONTRACTIONS:
            spans = np.add.outer(apostrophes, np.arange(len(contraction)))
            matches = apostrophes[
                (
                    code_points.take(spans, mode="clip") == list(map(ord, contraction))
                ).all(axis=1)
            ]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )
        non_space = np.flatnonzero(classes != SPACE)
        data = np.frombuffer(
            code_points.take(non_space).tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        word_bounds = byte_offsets.take(
            np.flatnonzero(np.append(is_word_start.take(non_space), True))
        )
        return Words(
            data,
            word_bounds,
            byte_offsets[batch.split(non_space)],
            [parts[1::2] for parts in split_texts],
        )

    def _encode_word(self, word: bytes) -> bytes:
        ids = b"".join(
            [
                token.id.to_bytes(4, "little")
                for token in self._library.model.tokenize(bytes_to_unicode(word))
            ]
        )
        if len(word) <= CACHED_WORD_BYTES:
            self._known_words[word] = ids
        return ids

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as a uint32 array of token ids."""
        if len(self._known_words) > CACHED_WORDS:
            self._known_words.clear()
        words = self.cut(texts)
        get_cached = self._known_words.get
        buffers = [None, pa.py_buffer(words.word_bounds), pa.py_buffer(words.data)]
        dict_array = pa.Array.from_buffers(
            pa.large_binary(), len(words.word_bounds) - 1, buffers
        ).dictionary_encode()
        ids_per_word = [
            get_cached(word) or self._encode_word(word)
            for word in dict_array.dictionary.to_numpy(zero_copy_only=False)
        ]
        _, byte_bounds, id_buffer = (
            pa.array(ids_per_word, pa.large_binary()).take(dict_array.indices).buffers()
        )
        bounds = (
            np.frombuffer(byte_bounds, np.int64)[
                np.searchsorted(words.word_bounds, words.stretch_bounds)
            ]
            // 4
        )
        segments = iter(
            np.split(np.frombuffer(id_buffer, "<u4", bounds[-1]), bounds[1:-1])
        )
        encoded = []
        for special_tokens in words.specials:
            parts = [next(segments)]
            for special_token in special_tokens:
                parts += [
                    np.array([self._special_ids[special_token]], np.uint32),
                    next(segments),
                ]
            encoded.append(np.concatenate(parts))
        return encoded


def _is_word_level(definition: str) -> bool:
    config = json.loads(definition)
    normalizer_types = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    patterns = [
        step.get("pattern")
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    is_compatible = normalizer_types == [
        "NFC",
        "Replace",
        "Lowercase",
    ] and patterns == [{"Regex": _WORD_PATTERN}, None]
    return is_compatible and is_plain_bpe(config)


def is_plain_bpe(config: dict) -> bool:
    """Check that a parsed definition is byte-level BPE that merges only by rank and matches added tokens literally."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ] + [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        config["normalizer"] and token["normalized"] for token in config["added_tokens"]
    ]
    return (
        model.get("type") == "BPE"
        and any(
            step.get("type") == "ByteLevel"
            for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        )
        and all(char in model["vocab"] for char in bytes_to_unicode(bytes(range(256))))
        and not any(unsupported)
    )


@lru_cache(maxsize=1)
def load_tokenizer(definition: str | bytes) -> JsonTokenizer | SentencePieceTokenizer:
    """Load the tokenizer, cached per process so that its lookup caches are reused across tasks."""
    if isinstance(definition, bytes):
        return SentencePieceTokenizer(definition)
    return (
        WordTokenizer(definition)
        if _is_word_level(definition)
        else JsonTokenizer(definition)
    )
