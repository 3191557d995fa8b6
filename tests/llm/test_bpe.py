"""Tests that the tree-reduced BPE matches ``tiktoken`` and round-trips exactly."""

import hashlib
import random
import sys
import unicodedata
from collections import Counter
from itertools import batched

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import bpe
from lapsewatch.llm.bpe_codec import BpeCodec
from lapsewatch.llm.pieces import SPLIT_PATTERN, split, splitter_for
from tests.compare import collect_rows
from tests.llm.samples import (
    library_encoding,
    make_edge_case_rows,
    ranks,
    read_parquet_rows,
    tokenizer_path,
)

FRAGMENTS = [
    *" \n\t'.1lsreé日📦\xa0\x85\x1c\0",
    "  ",
    "'ll",
    "a" * 70,
    "==" * 40,
    "thing" * 30,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@pytest.fixture(scope="module")
def fine_codec():
    """A codec with minimal leaf sizes, so nearly every position is a segment boundary."""
    return BpeCodec(ranks(), leaf_characters=1, leaf_bytes=1, leaf_ids=1)


def compute_token_digests(text: str | None) -> tuple[int, str, str]:
    ids = library_encoding().encode_ordinary(text or "")
    contents = " ".join(map(str, ids)), text or ""
    return len(ids), *(
        hashlib.sha256(content.encode()).hexdigest() for content in contents
    )


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(fine_codec, text):
    (ids,) = fine_codec.encode([text])
    assert ids.tolist() == library_encoding().encode_ordinary(text)
    assert fine_codec.decode(ids) == text.encode()


@settings(max_examples=200, deadline=None)
@given(TEXTS, TEXTS, TEXTS)
def test_join_is_associative_with_empty_text_as_identity(fine_codec, a, b, c):
    pieces = (regex.findall(SPLIT_PATTERN, text) for text in (a, b, c, a + b + c))
    join, (seg_a, seg_b, seg_c, expected) = fine_codec.join, map(
        fine_codec.segment, pieces
    )
    assert (
        join(join(seg_a, seg_b), seg_c) == join(seg_a, join(seg_b, seg_c)) == expected
    )


@pytest.mark.parametrize("seed", range(20))
def test_window_expansion_handles_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    token_ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )
    codec = BpeCodec(token_ranks, leaf_characters=rng.choice([1, 3, 500]), leaf_bytes=2)
    for _ in range(50):
        text = "".join(rng.choices("aabb ", [9, 9, 9, 9, 1], k=rng.randint(0, 120)))
        assert next(codec.encode([text])).tolist() == reference.encode_ordinary(text)


@pytest.mark.parametrize("unit", ["a", " ", "7", "abc", "日本"])
def test_very_long_piece_matches_tiktoken(unit):
    text = "x " + unit * 30_000 + "!"
    codec = BpeCodec(ranks())
    assert next(codec.encode([text])).tolist() == library_encoding().encode_ordinary(
        text
    )


def test_recent_unicode_letters_and_digits_match_tiktoken():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", all_chars)
    recent_chars = [
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    ]
    # A contraction is a separate piece after a letter or digit, but not after a symbol.
    texts = [
        "".join(f"a{char}'s 1{char}'ll" for char in batch)
        for batch in batched(recent_chars, 200)
    ]
    actual = [ids.tolist() for ids in BpeCodec(ranks()).encode(texts)]
    assert actual == [library_encoding().encode_ordinary(text) for text in texts]


def test_fast_path_splitter_matches_pattern_for_assigned_bmp_characters():
    assigned_chars = (
        chr(n)
        for n in range(1 << 16)
        if unicodedata.category(chr(n)) not in ("Cn", "Cs")
    )
    text = "".join(f"a{char}1{char}!  {char}'s" for char in assigned_chars)
    assert splitter_for(text) is splitter_for("a")
    assert splitter_for(text)(text) == split(text)


def test_corpus_digests_match_reference(spark, small_dir):
    expected = [
        (doc["doc_id"], *compute_token_digests(doc["text"]))
        for doc in read_parquet_rows(small_dir)
    ]
    assert sorted(collect_rows(bpe.bpe_digests(spark, small_dir))) == sorted(expected)


def test_encodes_edge_case_rows_independently(odd_docs, no_docs):
    actual = collect_rows(bpe.encode_documents(odd_docs).drop("ids"))
    assert Counter(actual) == Counter(
        (row[0], *compute_token_digests(row[1])) for row in make_edge_case_rows()
    )
    assert bpe.encode_documents(no_docs).collect() == []


def test_column_functions_round_trip_with_custom_ranks(odd_docs):
    ranks_file = "byte_bpe_multi_50k.tiktoken"
    encoded = odd_docs.select(
        "text", bpe.encode("text", tokenizer_path(ranks_file)).alias("ids")
    )
    for row in encoded.withColumn(
        "back", bpe.decode("ids", tokenizer_path(ranks_file))
    ).collect():
        assert row.ids == library_encoding(ranks_file).encode_ordinary(row.text or "")
        assert row.back == (row.text or "").encode()


def test_invalid_token_ids_decode_to_null(spark):
    arrays = [None, [50_256], [-1], [64, None], [], [64, 127]]
    ids = spark.createDataFrame(zip(arrays), "ids array<int>")
    decoded = [row[0] for row in ids.select(bpe.decode("ids")).collect()]
    assert decoded == [None, None, None, None, b"", b"a\xc3"]
