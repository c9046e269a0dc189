"""Pre-tokenization: split texts into words for byte-pair encoding, as configured by a tokenizer file."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from headword.llm.arrays import run_start_mask, pack_binary, unpack_binary

# Default split pattern for byte-level tokenizers, used unless the tokenizer file specifies another.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
SUPPORTED_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}, COLLAPSE_WHITESPACE]
# Characters that are already in NFC, lowercase independently of context, and have the same category in all Unicode
# versions in use: Latin, Greek except capital sigma, Cyrillic, common punctuation, kana, ideographs and Hangul syllables.
STABLE_CHAR_RANGES = (
    r"\x00-\x{24F}\x{391}-\x{3A1}\x{3A4}-\x{3CE}\x{400}-\x{45F}\x{2010}-\x{2027}"
    r"\x{3001}\x{3002}\x{3041}-\x{3096}\x{30A1}-\x{30FC}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
)
# The final UTF-8 byte of each whitespace character.
WHITESPACE_FINAL_BYTES = [
    *range(0x09, 0x0E),
    0x20,
    *range(0x80, 0x8B),
    0x9F,
    0xA0,
    0xA8,
    0xA9,
    0xAF,
]
# Prefix that marks a word as a special token. This byte never occurs in valid UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"
# Outside STABLE_CHAR_RANGES, so it can safely delimit fast-path chunks that are normalized as one string.
SEPARATOR = chr(0xFFFF)


def byte_level_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: printable Latin-1 maps to itself, the rest to U+0100 onward."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    ]


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space not preceded by whitespace (always a word boundary); return chunks and per-text offsets."""
    data, offsets = unpack_binary(texts, np.uint8)
    spaces = np.flatnonzero(data == 0x20)
    boundaries = np.sort(
        np.concatenate(
            [spaces[~np.isin(data[spaces - 1], WHITESPACE_FINAL_BYTES)], offsets]
        ),
        kind="stable",
    )
    boundaries = boundaries[run_start_mask(boundaries)]
    return pack_binary(data, boundaries), boundaries.searchsorted(offsets)


def _get_steps(config: dict | None, key: str) -> list[dict]:
    return [] if config is None else config.get(key, [config])


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"This pre-tokenizer is not supported: {steps}")


class WordSplitter:
    """Normalizes chunks and splits them into words.

    Python and the tokenizers library use Unicode tables that differ on rare characters, so chunks with any
    character outside :data:`STABLE_CHAR_RANGES` fall back to the library's slower normalizer and pre-tokenizer.
    """

    def __init__(
        self, config: dict, tokenizer: Tokenizer, special_tokens: Sequence[str]
    ):
        normalizers = _get_steps(config["normalizer"], "normalizers")
        if any(step not in SUPPORTED_NORMALIZERS for step in normalizers):
            raise ValueError(f"This normalizer is not supported: {normalizers}")
        self._lowers = {"type": "Lowercase"} in normalizers
        self._squeezes = COLLAPSE_WHITESPACE in normalizers
        self._word = regex.compile(
            _get_split_pattern(_get_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        escaped = [
            regex.escape(token)
            for token in sorted(special_tokens, key=len, reverse=True)
        ]
        self._special = regex.compile(f"({'|'.join(escaped) or '(?!)'})")
        self._unusual = "|".join([f"[^{STABLE_CHAR_RANGES}]", *escaped])
        self._bytes = {
            ord(char): byte for byte, char in enumerate(byte_level_alphabet())
        }

    def _by_library(self, chunk: str) -> Iterator[bytes]:
        for i, part in enumerate(self._special.split(chunk)):
            if i % 2:
                yield SPECIAL_TOKEN_MARKER + part.encode()
                continue
            normalized = (
                self._normalizer.normalize_str(part)
                if self._normalizer is not None
                else part
            )
            for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                yield word.translate(self._bytes).encode("latin-1")

    def __call__(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the non-empty ``chunks`` into UTF-8 words; return the words and per-chunk offsets."""
        if not len(chunks):
            return chunks, np.zeros(1, int)
        chunks = chunks.cast(pa.string())
        needs_fallback = pc.match_substring_regex(chunks, self._unusual)
        fast_path_text = SEPARATOR.join(
            pc.if_else(needs_fallback, "", chunks).to_numpy(zero_copy_only=False)
        )
        fast_path_text = (
            regex.sub(r"[^\S ]\s*| \s+", " ", fast_path_text)
            if self._squeezes
            else fast_path_text
        )
        words = []
        end_offsets = []
        find_words = self._word.findall
        for row, chunk in enumerate(
            (fast_path_text.lower() if self._lowers else fast_path_text).split(
                SEPARATOR
            )
        ):
            words += (
                find_words(chunk) if chunk else self._by_library(chunks[row].as_py())
            )
            end_offsets.append(len(words))
        return pa.array(words, pa.binary()), np.array([0, *end_offsets])
