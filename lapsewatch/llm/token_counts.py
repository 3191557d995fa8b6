"""Token counts per field or section, computed by tokenizing each document once.

Counts from separately tokenized sections don't sum to the document total, because tokens can cross
section boundaries. Instead, each token's character span is joined to the section intervals, and an
attribution rule assigns tokens that overlap multiple sections.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    struct,
    transform,
)

from lapsewatch.llm.bpe import broadcast_codec
from lapsewatch.llm.corpus import null_to_empty, read_table
from lapsewatch.llm.workers import to_list_array, prepare_workers

# Attribution rules: assign a boundary-crossing token by its first character, its last character,
# or its largest overlap (ties go to the earliest).
FIRST = "first"
LAST = "last"
MAJORITY = "majority"

# Section delimiter patterns. Each match is included in the section it ends.
SENTENCE_END = r"[.!?]\s+|\n\s*"
LINE_END = r"\n"

_SECTION_FIELDS = ("start", "end", "n_tokens", "n_crossing")
_COUNTS_SCHEMA = "total long, crossing long, " + ", ".join(
    f"{f} array<int>" for f in _SECTION_FIELDS
)


def count_by_section(
    docs: DataFrame,
    sections: Column | str | None = None,
    *,
    boundary: str = SENTENCE_END,
    rule: str = MAJORITY,
    ranks_path: str | None = None,
) -> DataFrame:
    """Return total and per-section token counts for each row of ``docs``.

    ``sections`` is an array of structs with ``start`` and exclusive ``end`` in code points. If
    omitted, the text is split after each match of ``boundary``. The result has ``doc_id``,
    ``n_tokens``, ``n_crossing`` (tokens that cross a boundary), ``n_outside`` (unassigned tokens)
    and ``sections`` in input order, each with its assigned ``n_tokens`` and the ``n_crossing``
    among them. The per-section token counts plus ``n_outside`` sum to ``n_tokens``.

    Sections are clipped to the text. Overlaps go to the section that starts first, with ties broken
    by input order. Null texts and null arrays are treated as empty, and null bounds as 0. Texts are
    never truncated. Duplicate rows are preserved, empty input gives empty output, and other columns
    are ignored.
    """
    if rule not in (FIRST, LAST, MAJORITY):
        raise ValueError(f"no such rule for crossing tokens: {rule!r}")
    prepare_workers(docs.sparkSession)
    codec = broadcast_codec(ranks_path)
    find_boundaries = regex.compile(boundary).finditer

    @arrow_udf(_COUNTS_SCHEMA)
    def attribute_tokens(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        doc_counts, texts = [], texts.to_pylist()
        for text, ids, doc_bounds in zip(
            texts, codec().encode(texts), bounds.to_pylist()
        ):
            if doc_bounds is None:
                offsets = np.unique(
                    [0, *(match.end() for match in find_boundaries(text)), len(text)]
                )
                doc_bounds = offsets[:-1], offsets[1:]
            starts, ends = _trim_overlaps(
                *np.clip(np.array(doc_bounds, np.int64), 0, len(text))
            )
            spans = token_spans(text, codec().token_bytes[ids])
            doc_counts.append(_count_section_tokens(*spans, starts, ends, rule))
        total, crossing, *per_section = zip(*doc_counts)
        columns = [pa.array(total, pa.int64()), pa.array(crossing, pa.int64())]
        columns += [to_list_array(values, np.int32) for values in per_section]
        return pa.StructArray.from_arrays(
            columns, ["total", "crossing", *_SECTION_FIELDS]
        )

    counts = attribute_tokens(null_to_empty("text"), _section_bounds(sections))
    assigned = aggregate("of.n_tokens", lit(0).cast("long"), lambda acc, n: acc + n)
    return docs.select("doc_id", counts.alias("of")).select(
        "doc_id",
        col("of.total").alias("n_tokens"),
        col("of.crossing").alias("n_crossing"),
        (col("of.total") - assigned).alias("n_outside"),
        arrays_zip(*(col("of")[f].alias(f) for f in _SECTION_FIELDS)).alias("sections"),
    )


def count_by_field(
    records: DataFrame, fields: Sequence[str], separator: str = "\n", **options
) -> DataFrame:
    """Count tokens in the model input formed by concatenating ``fields`` with ``separator``.

    Returns the totals from ``count_by_section`` plus a ``fields`` struct of per-field token counts.
    Separators belong to no field, and null fields are treated as empty.
    """
    values = [null_to_empty(field) for field in fields]
    spans = []
    start = lit(0)
    for value in values:
        spans.append(struct(start.alias("start"), (start + length(value)).alias("end")))
        start = start + length(value) + len(separator)
    text = concat_ws(separator, *values)
    sections = array(*spans)
    docs = records.select("doc_id", text.alias("text"), sections.alias("sections"))
    per_field = (
        col("sections")[i]["n_tokens"].alias(field) for i, field in enumerate(fields)
    )
    counts = count_by_section(docs, "sections", **options)
    return counts.withColumn("fields", struct(*per_field)).drop("sections")


def sentence_token_counts(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return total and per-sentence token counts for each document."""
    return count_by_section(read_table(spark, data_dir), ranks_path=ranks_path)


def token_spans(text: str, byte_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert token byte lengths to start and exclusive end offsets in whole characters."""
    is_lead_byte = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    cumulative_chars = np.cumsum(is_lead_byte, dtype=np.int32)
    byte_ends = np.cumsum(byte_lengths)
    return (
        cumulative_chars[byte_ends - byte_lengths] - 1,
        cumulative_chars[byte_ends - 1],
    )


def _section_bounds(sections: Column | str | None) -> Column:
    """Return section start and end offsets as two arrays, or null if ``sections`` is None."""
    if sections is None:
        return lit(None).cast("array<array<long>>")

    def extract_offsets(field: str) -> Column:
        values = transform(sections, lambda s: coalesce(s[field], lit(0)).cast("long"))
        return coalesce(values, array())

    return array(extract_offsets("start"), extract_offsets("end"))


def _trim_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim each section in place so it does not overlap any earlier section."""
    order = np.argsort(starts, kind="stable")
    ends[order] = np.maximum.accumulate(np.maximum(starts, ends)[order])
    starts[order[1:]] = np.maximum(starts[order[1:]], ends[order[:-1]])
    return starts, ends


def _count_section_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple:
    """Return total and crossing token counts, then ``_SECTION_FIELDS`` for disjoint sections."""
    # The sections and the gaps between them partition the text; segment i starts at offsets[i].
    is_nonempty = ends > starts
    offsets = np.unique(
        np.concatenate([[0], starts[is_nonempty], ends[is_nonempty], token_ends[-1:]])
    )
    first = np.searchsorted(offsets, token_starts, "right") - 1
    crossing = np.flatnonzero(token_ends > offsets[first + 1])
    assignments = first.copy()
    if rule != FIRST and len(crossing):
        last = np.searchsorted(offsets, token_ends[crossing]) - 1
        steps = np.arange((last - first[crossing]).max() + 1)
        candidates = np.minimum(first[crossing, None] + steps, last[:, None])
        overlap = np.minimum(offsets[candidates + 1], token_ends[crossing, None])
        overlap -= np.maximum(offsets[candidates], token_starts[crossing, None])
        assignments[crossing] = (
            last if rule == LAST else first[crossing] + overlap.argmax(axis=1)
        )

    section_segments = np.searchsorted(offsets, starts)
    n_tokens, n_crossing = (
        np.bincount(segment_ids, minlength=len(offsets))[section_segments] * is_nonempty
        for segment_ids in (assignments, assignments[crossing])
    )
    return len(assignments), len(crossing), starts, ends, n_tokens, n_crossing
