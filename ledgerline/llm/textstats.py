"""Counts that describe the surface of a text, for all documents of a slice at once."""

from __future__ import annotations

import numpy as np

from .textarrays import WHITE_SPACE, Slice, Words, gram_codes, mix, split_words

REPEAT_WINDOW = 5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_LINE_FEED = np.zeros(256, bool)
_LINE_FEED[0x0A] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True
_CHARACTER_START = (np.arange(256) & 0xC0) != 0x80


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each document, given where documents start."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def repeated(code: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Places whose hash occurs more than once in the same document."""
    key = mix(code + doc.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    at = np.searchsorted(twice, key)
    return np.flatnonzero(twice[np.minimum(at, len(twice) - 1)] == key)


def statistics(part: Slice, words: Words | None = None) -> dict[str, np.ndarray]:
    """Counts for each document of a slice; every one is 0 for an empty text.

    ``word_chars`` counts characters within words, ``n_dup_lines`` lines with a word that
    equal an earlier line, and ``n_repeat_words`` words within five-word windows that the
    text holds at least twice.
    """
    words = split_words(part, WHITE_SPACE, lower=False) if words is None else words
    data, offsets = part.data, part.offsets
    lines = split_words(part, _LINE_FEED, lower=False)
    total = np.searchsorted(words.start, lines.end) - np.searchsorted(words.start, lines.start)
    full = np.flatnonzero(total)
    line_doc = lines.doc[full]
    same = repeated(lines.code[full], line_doc)
    _, first = np.unique(np.stack([line_doc[same].astype(np.uint64), lines.code[full][same]]),
                         axis=1, return_index=True) if len(same) else (None, same)
    documents = np.arange(part.n + 1)
    dup_lines = (np.diff(np.searchsorted(line_doc[same], documents))
                 - np.bincount(line_doc[same][first], minlength=part.n))

    word_doc = words.doc
    codes, at = gram_codes(words, REPEAT_WINDOW)
    again = at[repeated(codes, word_doc[at])]
    edges = np.zeros(len(words.code) + 1, np.int64)
    edges += np.bincount(again, minlength=len(edges))
    edges -= np.bincount(again + REPEAT_WINDOW, minlength=len(edges))
    covered = np.cumsum(edges)[:-1] > 0
    next_same = np.zeros(len(words.code), bool)
    next_same[1:] = (words.code[1:] == words.code[:-1]) & (word_doc[1:] == word_doc[:-1])
    return {
        "n_words": words.counts,
        "word_chars": per_document(_CHARACTER_START[data] & ~WHITE_SPACE[data], offsets),
        "n_symbols": per_document(SYMBOLS[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": per_document(covered, words.first),
        "n_lines": np.bincount(line_doc, minlength=part.n),
        "n_echo_words": per_document(next_same, words.first),
        "n_upper": per_document(_UPPER[data], offsets),
        "n_digits": per_document(_DIGIT[data], offsets),
        "n_exclamations": per_document(data == ord("!"), offsets),
        "n_bars": per_document(data == ord("|"), offsets),
    }
