"""Tests for each pipeline stage on a corpus with injected test cases. The credential is fake."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from lapsewatch.sources.scratch import materialize
from tests.llm.samples import (
    make_documents_df,
    library_encoding,
    generate_text,
    read_parquet_rows,
    split_words,
)

CLEAN_TEXTS = {n: generate_text(n, 300 + n) for n in range(90)}
CREDENTIAL = "0123456789abcdef" * 2
INJECTED_TEXTS = {
    100: None,
    101: "1234 ---- 5678",
    102: CLEAN_TEXTS[5],
    103: CLEAN_TEXTS[6].replace(" ", "  ") + " kal",
    104: f'{generate_text(104, 300)} token = "{CREDENTIAL}"',
}


@pytest.fixture(scope="module")
def outputs(spark):
    rows = [
        (n, text, "north", f"s{n % 3}")
        for n, text in (CLEAN_TEXTS | INJECTED_TEXTS).items()
    ]
    docs = make_documents_df(spark, rows + rows[:1], clashing=True)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == previous.dtypes or name == corpus_pipeline.STAGES[-1][0]
        results[name] = docs.collect()
    return results


def test_drops_texts_without_a_language_then_deduplicates(outputs):
    assert {row.doc_id for row in outputs["language_id"]} == {
        *CLEAN_TEXTS,
        102,
        103,
        104,
    }
    assert sorted(row.doc_id for row in outputs["near_dedup"]) == [*CLEAN_TEXTS, 104]


def test_secret_scan_masks_only_the_credential(outputs):
    masked = {104: INJECTED_TEXTS[104].replace(CREDENTIAL, "[SECRET]")}
    assert {
        row.doc_id: row.text for row in outputs["secret_scan"]
    } == CLEAN_TEXTS | masked


def test_source_mix_matches_target_word_proportions(outputs):
    total = sum(len(split_words(row.text)) for row in outputs["secret_scan"])
    word_counts = Counter()
    for row in outputs["source_mix"]:
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == pytest.approx(
        {"s0": total * 5 / 8, "s1": total / 4, "s2": total / 8}, abs=3
    )


def test_encodes_every_source_mix_row(outputs):
    def encode_and_hash(text):
        ids = library_encoding().encode_ordinary(text)
        return tuple(ids), hashlib.sha256(text.encode()).hexdigest()

    actual = Counter(
        (row.doc_id, (*row.ids,), row.decoded_sha256) for row in outputs["bpe_encode"]
    )
    assert actual == Counter(
        (row.doc_id, *encode_and_hash(row.text)) for row in outputs["source_mix"]
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, odd_docs, "unused").collect()
    assert stage(spark, no_docs, "unused").collect() == []


def test_pipeline_runs_end_to_end_on_stored_documents(spark, small_dir):
    doc_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, small_dir).collect()
    )
    assert set(doc_counts) < {doc["doc_id"] for doc in read_parquet_rows(small_dir)}
    assert set(doc_counts.values()) == {1, 2, 3}
