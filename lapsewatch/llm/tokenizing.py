"""Batch text encoding with the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from lapsewatch.llm.workers import BoundedCache

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(string.punctuation.encode()))
# Non-ASCII whitespace starts with one of these four UTF-8 lead bytes.
_STARTS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_starts_at_split_point = re.compile(r"[ \n]\S").match
_WORDS_PER_CALL = 256


class BatchEncoder:
    """Encodes texts without truncation, treating special-token strings as ordinary text.

    A plain byte-level tokenizer encodes words independently, so in that case each distinct word is
    encoded once rather than once per occurrence. The resulting ids are identical.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        self.tokenizer = tokenizer
        self._codes = BoundedCache(self._encode)
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        vocabulary = tokenizer.get_vocab()
        # In a byte-level vocabulary, each character represents one byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._is_word_by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and isinstance(model, BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    @property
    def vocabulary_size(self) -> int:
        """The maximum token id plus one."""
        return len(self._token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated ids and each text's end offset."""
        data, offsets = _get_bytes_and_offsets(texts.cast(pa.large_string()))
        splits = (
            _find_safe_split_points(data, offsets)
            if self._is_word_by_word
            else np.unique(offsets)
        )
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *map(pa.py_buffer, (splits, data))
        )
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_pylist()
        if self._is_word_by_word:
            self._codes.learn(distinct_words, self._encode_words)
        encodings = list(map(self._codes.__getitem__, distinct_words))
        ids, word_offsets = _get_bytes_and_offsets(
            pa.array(encodings, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            word_offsets[np.searchsorted(splits, offsets[1:])] // 4,
        )

    def _encode(self, text: str) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, concatenating those at safe split points and splitting the ids afterwards."""
        encodings = {}
        for batch in batched(filter(_starts_at_split_point, words), _WORDS_PER_CALL):
            encoded = self._encode("".join(batch))
            token_ends = np.cumsum(self._token_bytes[np.frombuffer(encoded, np.uint32)])
            word_ends = np.cumsum([0, *map(len, map(str.encode, batch))])
            offsets = 4 * np.searchsorted(token_ends, word_ends, "right")
            encodings.update(
                zip(
                    batch,
                    (encoded[start:end] for start, end in pairwise(offsets.tolist())),
                )
            )
        return [encodings.get(word) or self._encode(word) for word in words]


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> BatchEncoder:
    """Build an encoder from a tokenizer's JSON string, cached per worker across tasks."""
    # Spark gives each task one core, so the library's threads would only contend with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchEncoder(Tokenizer.from_str(tokenizer_json))


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a large string or large binary array."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets where splitting does not change the byte-level pre-tokenizer's output.

    These are the last space or newline before a visible character of the same text, punctuation
    following a letter, and the text boundaries.
    """
    is_split = np.zeros(len(data) + 1, bool)
    current_bytes, next_bytes = data[:-1], data[1:]
    is_split[:-2] = (
        (current_bytes == 0x20) | (current_bytes == 0x0A)
    ) & _STARTS_VISIBLE[next_bytes]
    is_split[offsets[1:] - 1] = False
    is_split[1:-1] |= _IS_LETTER[current_bytes] & _IS_PUNCTUATION[next_bytes]
    is_split[offsets] = True
    return np.flatnonzero(is_split)
