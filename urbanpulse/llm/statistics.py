"""Counts that describe a text as a whole, for rules and classifiers."""

from __future__ import annotations

import numpy as np

from urbanpulse.llm.words import (SPACE, distinct_counts, repeated, row_sums, runs, span_hashes,
                                  window_hashes)

#: Characters that pile up in markup, code and junk.
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL = _table(SYMBOLS.encode())
_UPPER = _table(bytes(range(65, 91)))
_DIGIT = _table(b"0123456789")
_STOP = _table(b".!?")
_COMMA = _table(b",;:")
_NO_START = np.ones(256, bool)  # bytes that do not begin a character
_NO_START[0x80:0xC0] = False


def text_statistics(data: np.ndarray, bounds: np.ndarray, more: bool = False) -> dict:
    """Counts per text of a slice. Words are runs without ASCII white space.

    n_words; word_chars: characters in words; n_symbols; n_dup_lines: lines with a word that
    equal an earlier line; n_repeat_words: words inside windows of five words that the text has
    more than once. With ``more`` also counts that only classifiers use.
    """
    visible = ~SPACE[data]
    starts, ends, first = runs(visible, bounds)
    words = span_hashes(data, starts, ends)
    windows, window_first, places = window_hashes(words, first, WINDOW)
    again = places[repeated(windows, window_first)]
    cover = np.bincount(again, minlength=len(words) + 1) - np.bincount(
        np.minimum(again + WINDOW, len(words)), minlength=len(words) + 1)
    line_starts, line_ends, _ = runs(data != 10, bounds)
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_first = np.searchsorted(line_starts, bounds)
    n_lines = np.diff(line_first)
    lines = distinct_counts(span_hashes(data, line_starts, line_ends), line_first)
    found = {
        "n_words": np.diff(first),
        "word_chars": row_sums(visible & _NO_START[data], bounds),
        "n_symbols": row_sums(_SYMBOL[data], bounds),
        "n_dup_lines": n_lines - lines,
        "n_repeat_words": row_sums(np.cumsum(cover[:-1]) > 0, first),
    }
    if more:
        found |= {
            "n_lines": n_lines,
            "n_distinct_words": distinct_counts(words, first),
            "n_upper": row_sums(_UPPER[data], bounds),
            "n_digits": row_sums(_DIGIT[data], bounds),
            "n_stops": row_sums(_STOP[data], bounds),
            "n_commas": row_sums(_COMMA[data], bounds),
            "n_long_words": row_sums(ends - starts > 12, first),
            "n_short_words": row_sums(ends - starts < 4, first),
            "n_capitalised": row_sums(_UPPER[data[starts]], first),
            "n_ended_lines": row_sums(_STOP[data[line_ends - 1]], line_first),
        }
    return found
