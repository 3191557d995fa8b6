"""Tests comparing bottom-k sketches with exact shingle sets."""

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from lapsewatch.llm import fingerprints
from tests.compare import collect_rows
from tests.llm.samples import (
    make_edge_case_rows,
    generate_text,
    get_shingles,
    split_words,
)


def reference_sketch(
    *texts: str | None, k: int = fingerprints.SKETCH_SIZE
) -> list[int]:
    shingles = {shingle for text in texts for shingle in get_shingles(text, 5)}
    return sorted(
        xxhash.xxh64_intdigest(shingle.encode(), 42) >> 1 for shingle in shingles
    )[:k]


def estimate_overlap(spark, pairs) -> list[tuple]:
    texts = spark.createDataFrame(pairs, "a string, b string")
    sketches = texts.select(
        *(fingerprints.compute_sketch(name).alias(name) for name in "ab")
    )
    metrics = fingerprints.resemblance("a", "b"), fingerprints.containment("a", "b")
    return collect_rows(
        sketches.select(*metrics, fingerprints.estimate_distinct_shingles("a"))
    )


def compute_exact_overlap(text_a: str, text_b: str) -> tuple[float, float, int]:
    a = set(get_shingles(text_a, 5))
    b = set(get_shingles(text_b, 5))
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def make_overlapping_texts(seed: int, n_words: int) -> tuple[str, str]:
    words = split_words(generate_text(seed, 3 * n_words))
    offset = seed * n_words // 40
    return " ".join(words[:n_words]), " ".join(
        words[offset : offset + n_words * 3 // 2]
    )


def test_sketch_contains_smallest_hashes_of_full_text(odd_docs, no_docs):
    sketches = odd_docs.select(
        "text", fingerprints.compute_sketch("text").alias("sketch")
    )
    rows = sketches.select(
        "*", fingerprints.from_hex(fingerprints.to_hex("sketch"))
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        sketch == round_tripped == reference_sketch(text)
        for text, sketch, round_tripped in rows
    )
    assert no_docs.select(fingerprints.compute_sketch("text")).collect() == []


def test_short_text_estimates_are_exact(spark):
    pairs = [make_overlapping_texts(seed, 60) for seed in range(40)]
    assert np.allclose(
        estimate_overlap(spark, pairs), [compute_exact_overlap(*pair) for pair in pairs]
    )


def test_long_text_estimates_are_unbiased_and_within_standard_error(spark):
    pairs = [make_overlapping_texts(seed, 3_000) for seed in range(40)]
    estimated = np.array(estimate_overlap(spark, pairs))
    exact = np.array([compute_exact_overlap(*pair) for pair in pairs])
    errors = (estimated - exact) / [1, 1, 3_000]
    assert (np.abs(errors.mean(axis=0)) < [0.02, 0.02, 0.04]).all()
    # The second text is 1.5 times as long, so two thirds of the first text's hashes are comparable.
    standard_errors = np.array([0.5, 0.5 / np.sqrt(2 / 3), 1]) / np.sqrt(
        fingerprints.SKETCH_SIZE
    )
    assert (np.sqrt((errors**2).mean(axis=0)) < standard_errors).all()


def test_handles_identical_empty_and_null_sketches(spark):
    *short_results, long_result = estimate_overlap(
        spark, [(None, " "), ("", "word"), ("word", ""), (generate_text(0, 900),) * 2]
    )
    assert short_results == [
        (1.0, 1.0, 0.0),
        (0.0, 1.0, 0.0),
        (0.0, 0.0, 1.0),
    ] and long_result[:2] == (1.0, 1.0)

    null_sketches = spark.createDataFrame(
        [(None, [1]), ([], None)], "a array<long>, b array<long>"
    )
    functions = fingerprints.resemblance, fingerprints.containment, fingerprints.merge
    assert (
        collect_rows(null_sketches.select(*(f("a", "b") for f in functions)))
        == [(None,) * 3] * 2
    )


@pytest.mark.parametrize("k", [4, 128])
def test_merged_chunk_sketches_match_full_text_sketch(spark, k):
    words = split_words(generate_text(0, 5_004))
    chunks = [
        ("book", " ".join(words[start : start + 104])) for start in range(0, 5_000, 100)
    ]
    rows = [*chunks, chunks[0], (None, "no key"), ("blank", None)]
    texts = spark.createDataFrame(rows, "hash string, text string")
    sketches = texts.withColumn("sketch", fingerprints.compute_sketch("text", k))
    assert dict(
        collect_rows(fingerprints.merge_sketches_by_key(sketches, "hash", k=k))
    ) == {
        "book": reference_sketch(" ".join(words), k=k),
        None: reference_sketch("no key"),
        "blank": [],
    }
    merged_with_first = fingerprints.merge(
        "sketch", lit(reference_sketch(chunks[0][1], k=k)), k
    )
    for text, merged in sketches.select("text", merged_with_first).collect():
        assert merged == reference_sketch(text, chunks[0][1], k=k)
