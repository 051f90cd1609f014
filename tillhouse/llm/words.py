"""Word tokenisation, as Spark expressions and as vectorised NumPy operations on batches of texts."""

from __future__ import annotations

import functools
import string
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, translate

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    counts_to_offsets,
    row_sums,
    mix64,
    explode_indices,
)

# Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class WordSpans:
    """Word boundaries for a batch of texts.

    Word `i` is `symbols[starts[i]:ends[i]]`, and text `t` contains the words `offsets[t]:offsets[t + 1]`.
    """

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array, lower: bool = False) -> WordSpans:
        """Split texts on whitespace, matching `WORD_PATTERN`. Lowercase ASCII letters if `lower` is set."""
        data, offsets = flatten_bytes(texts)
        if lower:
            data = data + (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
        return cls.runs_of(data, offsets, (data != SPACE) & (data - ord("\t") > 4))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> WordSpans:
        """Split texts into lowercased runs of Unicode letters."""
        codepoints, offsets = code_points(texts)
        letters = fold_letters(codepoints)
        return cls.runs_of(letters, offsets, letters != SPACE)

    @classmethod
    def runs_of(
        cls, symbols: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
    ) -> WordSpans:
        """Build spans from the contiguous runs of the `in_word` mask within each text."""
        prev_in_word = np.append(False, in_word)
        next_in_word = np.append(in_word, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        return cls(
            symbols,
            starts,
            np.flatnonzero(is_boundary & prev_in_word),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        padded = np.append(self.symbols.view(np.uint8), np.zeros(8, np.uint8))
        windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

        def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            bytes_left = bytes_left.view(np.uint64)
            return mix64(
                (windows[positions] << (64 - 8 * np.minimum(bytes_left, 8)))
                + bytes_left * GOLDEN_GAMMA
            )

        starts = self.starts * self.symbols.itemsize
        sizes = (self.ends - self.starts) * self.symbols.itemsize
        hashes = hash_blocks(starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_words] - 1) // 8
        word, block = explode_indices(n_tail_blocks)
        tail_hashes = hash_blocks(
            starts[long_words][word] + 8 * (block + 1),
            sizes[long_words][word] - 8 * (block + 1),
        )
        hashes[long_words] = mix64(
            hashes[long_words] + row_sums(tail_hashes, counts_to_offsets(n_tail_blocks))
        )
        return hashes


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the `window_size` values starting at each position, zero-padding past the end of the array."""
    window_hashes = hashes.copy()
    for shift in range(1, window_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes[:-shift] += hashes[shift:]
    return mix64(window_hashes)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of all texts, each padded with a space on both sides."""
    padded = [
        f" {(text or b'').decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), counts_to_offsets(
        [len(text) for text in padded]
    )


def is_letter(codepoints: np.ndarray) -> np.ndarray:
    return _character_tables()[0].take(codepoints)


def fold_letters(codepoints: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep combining marks, and replace every other character with a space."""
    return _character_tables()[1].take(codepoints)


@functools.cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    categories = np.array(
        [
            unicodedata.category(chr(codepoint))[0]
            for codepoint in range(sys.maxunicode + 1)
        ]
    )
    folded = np.full(len(categories), SPACE, np.uint32)
    letters_and_marks = np.flatnonzero((categories == "L") | (categories == "M"))
    folded[letters_and_marks] = [
        ord(chr(codepoint).lower()[0]) for codepoint in letters_and_marks
    ]
    return categories == "L", folded
