"""Pre-tokenization: split text into the pieces that byte-level BPE encodes separately.

Which characters count as letters or digits depends on the Unicode version. The ``regex`` package
adopts new versions well before the tokenizer libraries, which treat the new characters as symbols.
These characters are detected with Arrow's tables, which follow Unicode 16, as ``tiktoken``'s do.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from lapsewatch.llm.workers import to_code_points

# Matches contractions and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Splitter = Callable[[str], list[str]]

_BMP_SIZE = 1 << 16
_PIECE_REGEX = regex.compile(SPLIT_PATTERN)
_split_with_regex = partial(_PIECE_REGEX.findall, concurrent=False)


def split(text: str) -> list[str]:
    """Split any text into pieces, treating characters unknown to Arrow as symbols."""
    code_points = to_code_points(text).copy()
    code_points[_unicode_mismatch_mask().take(code_points)] = ord("#")
    matches = _PIECE_REGEX.finditer(code_points.tobytes().decode("utf-32-le"))
    return [text[match.start() : match.end()] for match in matches]


def splitter_for(text: str) -> Splitter:
    """Return the fastest splitter equivalent to ``split`` on this text and all its substrings."""
    code_points = to_code_points(text)
    if _unicode_mismatch_mask().take(code_points).any():
        return split
    return (
        _build_bmp_splitter()
        if code_points.max(initial=0) < _BMP_SIZE
        else _split_with_regex
    )


@cache
def _build_bmp_splitter() -> Splitter:
    """Build a splitter with explicit BMP character ranges, which ``re`` compiles to bitmaps."""
    bmp_chars = "".join(map(chr, range(_BMP_SIZE)))
    letter, digit, space = (
        "".join(
            f"{run[0]}-{run[-1]}" for run in regex.findall(f"{char_class}+", bmp_chars)
        )
        for char_class in (r"\p{L}", r"\p{N}", r"\s")
    )
    return re.compile(
        f" ?+[{letter}]++|'(?:s|t|re|ve|m|ll|d)| ?+[{digit}]++| ?+[^{space}{letter}{digit}]++"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    ).findall


@cache
def _unicode_mismatch_mask() -> np.ndarray:
    """Return a mask of code points that are alphanumeric in ``regex`` but unassigned in Arrow."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "ignore")
    alnum = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    mask = np.zeros(len(code_points), bool)
    mask[to_code_points(alnum)] = ~np.asarray(
        pc.utf8_is_printable(pa.array(list(alnum)))
    )
    return mask
