"""Text quality features for any language with whitespace-delimited words."""

from __future__ import annotations

import math
import sys
from collections import Counter
from functools import cache
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.workers import to_code_points

# Punctuation used in ordinary prose. Any other punctuation counts as a symbol.
PROSE_PUNCTUATION = ".,;:'\"()-?¿«»‘’“”„–—、。，"

_SYMBOL, _LETTER, _CAPITAL, _DIGIT, _BLANK, _MARK = range(6)
# Lexical diversity is measured in windows of this many words to avoid penalising long texts.
_DIVERSITY_WINDOW = 50
_SHORT_WORD_LENGTH = 3


class Statistics(NamedTuple):
    """Input features for the quality model. All except the log features are ratios in [0, 1]."""

    log_words: float
    log_word_length: float
    symbols: float
    capitals: float
    digits: float
    blanks: float
    prose_marks: float
    plain_words: float
    short_plain_words: float
    word_variety: float
    commonest_word: float
    repeated_trigrams: float
    repeated_lines: float


def describe(text: str) -> Statistics:
    """Compute statistics over the full text. All values are 0 for an empty string."""
    class_counts = np.bincount(
        _character_class_lookup()[to_code_points(text)], minlength=6
    ).tolist()
    words = text.split()
    lines = list(filter(None, text.splitlines()))
    n_characters = max(len(text), 1)
    n_words = max(len(words), 1)
    alpha_word_lengths = np.fromiter(map(len, filter(str.isalpha, words)), np.int32)
    windows = (
        words[i : i + _DIVERSITY_WINDOW]
        for i in range(0, len(words), _DIVERSITY_WINDOW)
    )
    distinct_trigrams = len(set(zip(words, words[1:], words[2:])))
    return Statistics(
        log_words=math.log1p(len(words)),
        log_word_length=math.log1p((len(text) - class_counts[_BLANK]) / n_words),
        symbols=class_counts[_SYMBOL] / n_characters,
        capitals=class_counts[_CAPITAL] / n_characters,
        digits=class_counts[_DIGIT] / n_characters,
        blanks=class_counts[_BLANK] / n_characters,
        prose_marks=class_counts[_MARK] / n_characters,
        plain_words=len(alpha_word_lengths) / n_words,
        short_plain_words=np.count_nonzero(alpha_word_lengths <= _SHORT_WORD_LENGTH)
        / n_words,
        word_variety=sum(map(len, map(set, windows))) / n_words,
        commonest_word=(max(Counter(words).values(), default=1) - 1) / n_words,
        repeated_trigrams=(max(len(words) - 2, 0) - distinct_trigrams) / n_words,
        repeated_lines=(len(lines) - len(set(lines))) / max(len(lines), 1),
    )


@cache
def _character_class_lookup() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    char_classes = np.full(len(characters), _SYMBOL, np.uint8)
    char_classes[np.strings.isalpha(characters)] = _LETTER
    char_classes[np.strings.isupper(characters)] = _CAPITAL
    char_classes[np.strings.isdigit(characters)] = _DIGIT
    char_classes[np.strings.isspace(characters)] = _BLANK
    char_classes[to_code_points(PROSE_PUNCTUATION)] = _MARK
    return char_classes
