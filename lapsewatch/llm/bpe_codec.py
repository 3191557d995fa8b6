"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: joining the encodings of two adjacent texts gives the encoding of their
concatenation. A text is split recursively into small leaves. Each join re-encodes only a window
around the boundary, expanding it until everything outside is provably unchanged. The same
reduction is used to encode the bytes of a long piece (pre-token) and to decode token IDs.
"""

from __future__ import annotations

import base64
import operator
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain
from typing import NamedTuple, TypeVar

import numpy as np

from lapsewatch.llm.pieces import Splitter, split, splitter_for
from lapsewatch.llm.workers import BoundedCache, batch_texts, chunk_text

# The split pattern has no lookbehind and reads at most this many characters past a piece's end.
_LOOKAHEAD = 2

_NO_RANK = np.iinfo(np.int32).max
_CHARS_PER_BATCH = 1 << 19

Result = TypeVar("Result")


def tree_reduce(
    items: Sequence,
    leaf_size: int,
    leaf_fn: Callable[[Sequence], Result],
    combine_fn: Callable[[Result, Result], Result],
) -> Result:
    """Apply ``leaf_fn`` to chunks of at most ``leaf_size`` and reduce pairwise with ``combine_fn``.

    Splits fall on powers of two, where tokens in a long run of one character tend to end.
    """
    if len(items) <= leaf_size:
        return leaf_fn(items)
    split_index = 1 << ((len(items) - 1).bit_length() - 1)
    halves = items[:split_index], items[split_index:]
    return combine_fn(
        *(tree_reduce(half, leaf_size, leaf_fn, combine_fn) for half in halves)
    )


class Segment(NamedTuple):
    """An encoded text: its pieces and each piece's token IDs, packed as 32-bit integers."""

    pieces: list[str]
    codes: list[bytes]


class BpeCodec:
    """BPE encoder and decoder backed by a rank table, where a token's rank is also its ID."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        leaf_characters: int = 1024,
        leaf_bytes: int = 128,
        leaf_ids: int = 1024,
    ):
        self.ranks = ranks
        self.leaf_characters = leaf_characters
        self.leaf_bytes = leaf_bytes
        self.leaf_ids = leaf_ids
        self.tokens = np.full(max(ranks.values()) + 1, b"", object)
        self.tokens[list(ranks.values())] = np.array(list(ranks), object)
        self.token_bytes = np.fromiter(map(len, self.tokens), np.int32)
        self._longest_token = int(self.token_bytes.max())
        self._codes = BoundedCache(self._encode_piece)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        pairs = [
            (ranks[token[:pos]] << 32 | ranks[token[pos:]], rank)
            for token, rank in ranks.items()
            for pos in range(1, len(token))
            if token[:pos] in ranks and token[pos:] in ranks
        ]
        self._pairs, self._merged = np.array(
            [*sorted(pairs), (2**63 - 1, _NO_RANK)]
        ).T.copy()

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text. Leaves from multiple texts are encoded in batches."""
        for batch in batch_texts(texts, _CHARS_PER_BATCH):
            splitters = list(map(splitter_for, batch))
            leaves_per_text = [
                list(map(splitter, chunk_text(text, self.leaf_characters)))
                for splitter, text in zip(splitters, batch)
            ]
            self._codes.learn(
                set().union(*chain(*leaves_per_text)), self._encode_pieces
            )
            for splitter, leaves in zip(splitters, leaves_per_text):
                join_segments = partial(self.join, splitter=splitter)
                root = tree_reduce(
                    leaves, 1, lambda leaf: self.segment(*leaf), join_segments
                )
                yield np.frombuffer(b"".join(root.codes), np.int32)

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token IDs to bytes, or return None if any ID is out of vocabulary."""
        if not (
            ((ids >= 0) & (ids < len(self.tokens))).all()
            and self.token_bytes[ids].all()
        ):
            return None
        return tree_reduce(ids, self.leaf_ids, self._spell, operator.add)

    def segment(self, pieces: list[str]) -> Segment:
        """Encode the pieces of a text."""
        return Segment(pieces, list(map(self._codes.__getitem__, pieces)))

    def join(
        self, left: Segment, right: Segment, splitter: Splitter = split
    ) -> Segment:
        """Combine two adjacent segments, re-encoding a window around their boundary.

        A piece followed by ``_LOOKAHEAD`` others was split without reading the end of its text, so
        appending text cannot change it. This determines where the window starts. Once the window's
        last ``_LOOKAHEAD`` pieces match those from the right segment, both share a stable split
        point, and the pieces after a split point do not depend on the text before it.
        """
        tail = left.pieces[-_LOOKAHEAD:]
        width = 2 * _LOOKAHEAD
        while True:
            head = right.pieces[:width]
            window = splitter("".join(tail + head))
            if width >= len(right.pieces) or window[-_LOOKAHEAD:] == head[-_LOOKAHEAD:]:
                break
            width *= 2

        codes_by_piece = dict(
            zip(tail + head, left.codes[-_LOOKAHEAD:] + right.codes[:width])
        )
        boundary_piece = "".join(tail[-1:] + head[:1])
        if (
            len(boundary_piece) > self._longest_token
            and boundary_piece in window
            and boundary_piece not in codes_by_piece
        ):
            boundary_ids = array("i", left.codes[-1]), array("i", right.codes[0])
            codes_by_piece[boundary_piece] = self._join_tokens(*boundary_ids).tobytes()
        codes = [codes_by_piece.get(piece) or self._codes[piece] for piece in window]
        return Segment(
            left.pieces[:-_LOOKAHEAD] + window + right.pieces[width:],
            left.codes[:-_LOOKAHEAD] + codes + right.codes[width:],
        )

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        if data in self.ranks:
            return array("i", [self.ranks[data]]).tobytes()
        return tree_reduce(
            data, self.leaf_bytes, self._merge, self._join_tokens
        ).tobytes()

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode a batch of short pieces; the vectorized equivalent of ``_encode_piece``.

        Pieces are rows of a matrix that shrinks by one column per merge step. A piece is added when
        the matrix width equals its byte length and removed when no merges remain. Each row is
        padded on both sides with a sentinel token that never merges.
        """
        data = np.array(list(map(str.encode, pieces)), object)
        sizes = np.fromiter(map(len, data), int)
        codes = np.empty(len(data), object)
        max_width, piece_indices = sizes.max(initial=0), np.empty(0, int)
        tokens, ranks = np.empty((0, max_width + 2), int), np.empty(
            (0, max_width + 1), int
        )
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(sizes == width)
            new_tokens = self._byte_ids[
                np.frombuffer(b"".join(data[new_indices]), np.uint8)
            ]
            new_tokens = np.pad(
                new_tokens.reshape(-1, width),
                ((0, 0), (1, 1)),
                constant_values=_NO_RANK,
            )
            piece_indices, tokens = np.append(piece_indices, new_indices), np.vstack(
                [tokens, new_tokens]
            )
            ranks = np.vstack(
                [ranks, self._ranks_of(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            is_done = merge_pos == 0
            final_tokens = tokens[is_done, 1:-1].astype(np.int32)
            codes[piece_indices[is_done]] = (
                final_tokens.view(f"V{4 * width}").ravel().astype(object)
            )
            piece_indices, tokens, ranks, merge_pos = (
                arr[~is_done] for arr in (piece_indices, tokens, ranks, merge_pos)
            )

            row_indices = np.arange(len(piece_indices))
            tokens[row_indices, merge_pos + 1] = merged = ranks[row_indices, merge_pos]
            ranks[row_indices, merge_pos - 1] = self._ranks_of(
                tokens[row_indices, merge_pos - 1], merged
            )
            ranks[row_indices, merge_pos + 1] = self._ranks_of(
                merged, tokens[row_indices, merge_pos + 2]
            )
            keep_mask = np.arange(width + 2) != merge_pos[:, None]
            tokens = tokens[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
        # A piece in the vocabulary encodes as a single token, even if no merge sequence produces it.
        return [
            self._encode_piece(piece) if piece_bytes in self.ranks else code
            for piece, piece_bytes, code in zip(pieces, data, codes)
        ]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_RANK)

    def _join_tokens(self, left: array, right: array) -> array:
        """Combine the tokens of two adjacent chunks of one piece.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is,
        since the first merge across a token boundary would also occur for that pair in isolation.
        So once the window's outermost tokens are unchanged, every pair belongs to a known encoding.
        """
        n_left = n_right = 2
        while True:
            window = self._merge(self._spell(left[-n_left:] + right[:n_right]))
            is_left_stable = n_left >= len(left) or window[0] == left[-n_left]
            is_right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if is_left_stable and is_right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left * (1 if is_left_stable else 2)
            n_right = n_right * (1 if is_right_stable else 2)

    def _merge(self, data: bytes) -> array:
        """Merge adjacent tokens, lowest rank first, breaking ties by leftmost position."""
        get_rank, size = self.ranks.get, len(data)
        # ends[i] is the end of the token starting at i; starts[i] is the start of the one ending at i.
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(data[starts[start] : end])) is not None:
                heappush(merge_heap, (rank, starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heappush(merge_heap, (rank, start, ends[end]))
        return array(
            "i", [get_rank(data[pos:end]) for pos, end in enumerate(ends[:size]) if end]
        )

    def _spell(self, ids: Sequence[int]) -> bytes:
        return b"".join(self.tokens.take(ids).tolist())


@lru_cache(maxsize=1)
def codec_of(ranks_text: str) -> BpeCodec:
    """Build a codec from ``<Base64 token> <rank>`` lines. Cached on each worker across tasks."""
    lines = (line.split() for line in ranks_text.splitlines())
    return BpeCodec(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    )
