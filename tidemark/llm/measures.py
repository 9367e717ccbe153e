"""Measures of text quality, taken for a whole column of texts at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tidemark.llm.arrays import mix
from tidemark.llm.text import Texts, window_hashes

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?\"':;)")] = True


def _owned(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Tell apart equal hashes of different texts."""
    return mix(hashes + (owner + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _distinct_per_text(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    _, first = np.unique(_owned(hashes, owner), return_index=True)
    return np.bincount(owner[first], minlength=texts)


def _word_owner(t: Texts) -> np.ndarray:
    return np.repeat(np.arange(len(t)), np.diff(t.word_offsets))


def n_words(t: Texts) -> np.ndarray:
    """Words."""
    return np.diff(t.word_offsets)


def n_chars(t: Texts) -> np.ndarray:
    """Code points, white space included."""
    return t.per_text((t.data & 0xC0) != 0x80)


def word_chars(t: Texts) -> np.ndarray:
    """Code points that stand in words."""
    return t.per_text(((t.data & 0xC0) != 0x80) & ~t.is_space)


def n_symbols(t: Texts) -> np.ndarray:
    """Characters that prose hardly uses: ``# * $ % & | < >``."""
    return t.per_text(_SYMBOL[t.data])


def n_lines(t: Texts) -> np.ndarray:
    """Lines that hold a word."""
    return np.bincount(_lines_with_words(t)[2], minlength=len(t))


def n_dup_lines(t: Texts) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of their text."""
    starts, ends, owner = _lines_with_words(t)
    return np.bincount(owner, minlength=len(t)) - _distinct_per_text(t.hashes(starts, ends), owner, len(t))


def _lines_with_words(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, owner = t.lines
    first = np.searchsorted(t.words[0], starts)
    held = np.searchsorted(t.words[0], ends) > first
    return starts[held], ends[held], owner[held]


def n_repeat_words(t: Texts) -> np.ndarray:
    """Words within three-word windows that their text holds at least twice."""
    owner = _word_owner(t)
    windows = window_hashes(t.hashes(*t.words), 3)
    covered = np.zeros(len(owner), bool)
    if len(windows):
        whole = owner[2:] == owner[:-2]
        windows = _owned(windows, owner[:-2])
        ordered = np.sort(windows[whole])
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            at = np.minimum(np.searchsorted(twice, windows), len(twice) - 1)
            found = whole & (twice[at] == windows)
            for i in range(3):
                covered[i : i + len(found)] |= found
    return np.bincount(owner[covered], minlength=len(t))


def n_distinct_words(t: Texts) -> np.ndarray:
    """Different words."""
    return _distinct_per_text(t.hashes(*t.words), _word_owner(t), len(t))


def n_capitals(t: Texts) -> np.ndarray:
    """Capital letters of Latin scripts: A-Z and the accented ones up to U+00DE."""
    d = t.data
    accented = np.zeros(len(d), bool)
    accented[1:] = (d[:-1] == 0xC3) & (d[1:] - np.uint8(0x80) < 0x1F)
    return t.per_text((d - np.uint8(65) < 26) | accented)


def n_digits(t: Texts) -> np.ndarray:
    """Digits 0-9."""
    return t.per_text(t.data - np.uint8(48) < 10)


def n_exclamations(t: Texts) -> np.ndarray:
    """Exclamation marks."""
    return t.per_text(t.data == 0x21)


def n_closed_lines(t: Texts) -> np.ndarray:
    """Lines that hold a word and end as sentences do."""
    _, ends, owner = _lines_with_words(t)
    return np.bincount(owner[_SENTENCE_END[t.data[ends - 1]]], minlength=len(t))


#: Every measure by its name.
MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    f.__name__: f
    for f in (
        n_words, n_chars, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words,
        n_distinct_words, n_capitals, n_digits, n_exclamations, n_closed_lines,
    )
}
