"""Test that packed token files round-trip the exact ids produced by the ``tokenizers`` library."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewatch.llm import packed_ids, token_files
from lapsewatch.llm.corpus import read_table
from lapsewatch.llm.tokenizing import BatchEncoder
from tests.compare import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    read_parquet_rows,
    tokenizer_path,
)

FRAGMENTS = [
    *" \n\t'.1aé日📦\xa0\x85\u2003\u3000\x1c\0",
    "  ",
    "ll",
    "s",
    "word",
    "<|endoftext|>",
]


def load_tokenizer(filename: str = token_files.TOKENIZER_FILE) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(filename))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load_tokenizer()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return BatchEncoder(load_tokenizer())


@pytest.mark.parametrize("width", range(1, 33))
def test_packs_ids_at_exact_bit_width_in_little_endian_order(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 2**width, 20), 2**width - 1
    )
    expected_int = sum(int(token_id) << width * idx for idx, token_id in enumerate(ids))
    packed = packed_ids.pack(ids, width)
    assert packed == expected_int.to_bytes(3 * width, "little")
    assert packed_ids.unpack(packed, width).tolist() == [*ids, 0, 0, 0]


def test_bit_width_is_minimal_and_overflow_raises():
    vocab_sizes = 1, 2, 3, 32_768, 32_769, 50_257
    assert list(map(packed_ids.bits_for, vocab_sizes)) == [1, 1, 2, 15, 16, 16]
    with pytest.raises(ValueError, match="4 bits"):
        packed_ids.pack(np.array([16]), 4)


@pytest.mark.parametrize("n_ids", [2 * packed_ids.BLOCK_IDS, 10_001])
def test_reader_supports_random_access_by_range_and_document(tmp_path, n_ids):
    ids = np.random.default_rng(0).integers(0, 2**17, n_ids).astype(np.uint32)
    with pa.OSFile(str(tmp_path / "ids"), "wb") as file:
        writer = packed_ids.PackedWriter(file, 17)
        writer.add(pa.array([None, -3]), ids[:5_000], np.array([7, 5_000]))
        writer.add(pa.array([8]), ids[5_000:], np.array([n_ids - 5_000]))
        writer.finish()

    reader = packed_ids.PackedReader(pa.OSFile(str(tmp_path / "ids")))
    for start, stop in [
        (0, 0),
        (0, n_ids),
        (4_095, 4_097),
        (n_ids - 1, n_ids),
        (n_ids, n_ids),
    ]:
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])
    assert reader.doc_ids.to_pylist() == [None, -3, 8]
    assert np.array_equal(reader.document(-3), ids[7:5_000])
    with pytest.raises(KeyError):
        reader.document(0)
    with pytest.raises(ValueError, match="complete"):
        packed_ids.PackedReader(pa.BufferReader((tmp_path / "ids").read_bytes()[:-1]))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, end_offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
    assert [part.tolist() for part in np.split(ids, end_offsets)[:-1]] == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer = load_tokenizer("word_bpe_49k.json")
    texts = list(EDGE_CASE_TEXTS[1:])
    ids, _ = BatchEncoder(tokenizer).encode(pa.array(texts))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.tolist() == [
        token_id for encoding in expected for token_id in encoding.ids
    ]


def test_index_has_offset_and_checksum_for_every_document(spark, small_dir, ids_of):
    docs = sorted(read_parquet_rows(small_dir), key=lambda doc: doc["doc_id"])
    encoded = [np.array([*ids_of(doc["text"]), 0], "<u4") for doc in docs]
    start_offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (d["doc_id"], s, len(e), zlib.crc32(e))
        for d, s, e in zip(docs, start_offsets, encoded)
    ]
    assert (
        sorted(collect_rows(token_files.packed_token_index(spark, small_dir)))
        == expected
    )


def test_multi_file_read_preserves_global_order_and_ignores_files_not_in_manifest(
    spark, small_dir, tmp_path, ids_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    token_files.write_token_files(
        read_table(session, small_dir), str(tmp_path), file_ids=5_000
    )
    (tmp_path / "ids-00000000-000000-of-a-lost-task.bin").write_bytes(
        b"made-up remains"
    )

    assert token_files.read_manifest(spark, str(tmp_path)).count() > 8
    actual = (
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    )
    docs = sorted(read_parquet_rows(small_dir), key=lambda doc: doc["doc_id"])
    assert [row.ids for row in actual] == [[*ids_of(doc["text"]), 0] for doc in docs]
    assert [row.start for row in actual[1:]] == [
        row.start + row.n_tokens for row in actual[:-1]
    ]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(read_table(spark, small_dir), str(tmp_path))


def test_round_trips_edge_case_rows_with_out_of_vocabulary_end_id(
    spark, odd_docs, no_docs, tmp_path, ids_of
):
    token_files.write_token_files(odd_docs, str(tmp_path / "odd rows"), end_id=70_000)
    tokens_df = token_files.read_token_files(spark, str(tmp_path / "odd rows")).orderBy(
        "start"
    )
    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    )
    assert collect_rows(tokens_df.select("doc_id", "ids")) == [
        (r[0], [*ids_of(r[1]), 70_000]) for r in rows
    ]

    token_files.write_token_files(no_docs, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []
