"""Word shingle hashing."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's ``xxhash64``, so the same hashes can be computed in SQL.
SEED = 42

# Matches about 256 KB of text, extended to the end of the current word.
_CHUNK_REGEX = re.compile(rb".{1,262144}\S*", re.DOTALL)


def shingle_hashes(text: bytes | None, size: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all ``size``-word shingles in a UTF-8 text, including duplicates.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with a single space. A
    text with fewer than ``size`` words forms one shingle, and a text with no words yields nothing.
    Long texts are processed in chunks, and each shingle occurrence appears in exactly one chunk.
    """
    overlap: list[bytes] = []
    is_short = True
    for chunk in _CHUNK_REGEX.finditer(text or b""):
        words = overlap + chunk[0].lower().split()
        if len(words) >= size:
            is_short = False
            yield _hash_shingles(zip(*(words[offset:] for offset in range(size))))
        overlap = words[max(len(words) - size + 1, 0) :]
    if is_short and overlap:
        yield _hash_shingles([overlap])


def _hash_shingles(shingles: Iterable[Sequence[bytes]]) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
