"""Test token attribution against a character-level reference built on ``tokenizers`` offsets."""

import random
from collections import Counter
from itertools import groupby

import pytest
from tokenizers import Tokenizer

from lapsewatch.llm import token_counts
from lapsewatch.llm.token_counts import FIRST, LAST, MAJORITY
from tests.compare import collect_rows
from tests.llm.samples import (
    library_encoding,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    tokenizer_path,
)

SECTIONED_DOC_SCHEMA = (
    "doc_id long, text string, parts array<struct<start int, end int>>"
)


def reference_section_counts(
    offsets, text_length: int, sections, rule: str
) -> list[int]:
    """Count tokens per section using a character-to-section mapping."""
    char_to_section = [None] * text_length
    for section_idx in sorted(
        range(len(sections)), key=lambda n: (sections[n][0], n), reverse=True
    ):
        start, end = sections[section_idx]
        for char_idx in range(start, min(end, text_length)):
            char_to_section[char_idx] = section_idx
    counts = Counter()
    for start, end in offsets:
        runs = [
            (section, len(list(run)))
            for section, run in groupby(char_to_section[start:end])
        ]
        run_by_rule = {
            FIRST: runs[0],
            LAST: runs[-1],
            MAJORITY: max(runs, key=lambda run: run[1]),
        }
        counts[run_by_rule[rule][0]] += 1
    return [counts[section_idx] for section_idx in range(len(sections))]


@pytest.mark.parametrize("rule", [FIRST, LAST, MAJORITY])
def test_counts_tokens_in_unordered_sections_with_gaps_and_overlaps(spark, rule):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        text = (
            generate_text(doc_id, rng.randint(0, 9), rng.choice(["north", "east"]))
            + " 📦 together"
        )
        starts = [rng.randint(0, len(text)) for _ in range(rng.randint(0, 12))]
        rows.append(
            (doc_id, text, [(start, start + rng.randint(-1, 12)) for start in starts])
        )
    docs_df = spark.createDataFrame(rows, SECTIONED_DOC_SCHEMA)
    actual = (
        token_counts.count_by_section(docs_df, "parts", rule=rule)
        .orderBy("doc_id")
        .collect()
    )

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for (_, text, sections), row in zip(rows, actual, strict=True):
        offsets = tokenizer.encode(text).offsets
        expected = reference_section_counts(offsets, len(text), sections, rule)
        assert [section.n_tokens for section in row.sections] == expected
        assert (row.n_tokens, row.n_outside) == (
            len(offsets),
            len(offsets) - sum(expected),
        )


def test_sentence_spans_cover_document_and_counts_sum_to_total(spark, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_parquet_rows(small_dir)}
    rows = token_counts.sentence_token_counts(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(row.n_crossing for row in rows)
    for row in rows:
        starts, ends, section_counts, crossing_counts = zip(*row.sections)
        assert (0, *ends) == (*starts, len(texts[row.doc_id]))
        assert row.n_tokens == len(
            library_encoding().encode_ordinary(texts[row.doc_id])
        )
        assert (sum(section_counts), sum(crossing_counts), 0) == (
            row.n_tokens,
            row.n_crossing,
            row.n_outside,
        )


@pytest.mark.parametrize(
    ("rule", "shares"), [(FIRST, (1, 0)), (LAST, (0, 1)), (MAJORITY, (0, 1))]
)
def test_token_spanning_two_fields_is_counted_once(spark, rule, shares):
    rows = [(1, "he", "llo"), (2, None, "hello"), (3, None, None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, title string, text string")
    counts_df = token_counts.count_by_field(
        docs_df, ["title", "text"], separator="", rule=rule
    )
    assert collect_rows(counts_df) == [
        (1, 1, 1, 0, shares),
        (2, 1, 0, 0, (0, 1)),
        (3, 0, 0, 0, (0, 0)),
    ]


def test_handles_null_sections_and_bounds(spark):
    rows = [
        (1, "a b", None),
        (2, "a b", [None, (None, 1), (1, None)]),
        (3, None, [(0, 5)]),
    ]
    counts_df = token_counts.count_by_section(
        spark.createDataFrame(rows, SECTIONED_DOC_SCHEMA), "parts"
    )
    counts = collect_rows(counts_df.select("n_outside", "sections.n_tokens"))
    assert counts == [(2, []), (1, [0, 1, 0]), (0, [0])]


def test_counts_tokens_for_each_edge_case_row(odd_docs, no_docs):
    counts_df = token_counts.count_by_section(odd_docs, boundary=token_counts.LINE_END)
    expected = [
        (r[0], len(library_encoding().encode_ordinary(r[1] or "")), 0)
        for r in make_edge_case_rows()
    ]
    assert Counter(
        collect_rows(counts_df.select("doc_id", "n_tokens", "n_outside"))
    ) == Counter(expected)
    assert token_counts.count_by_section(no_docs).collect() == []
    with pytest.raises(ValueError, match="rule"):
        token_counts.count_by_section(no_docs, rule="any")
