"""Assemble CSV records from physical lines, with no task processing more than a chunk of a file.

Blank lines outside a record are skipped. A file's first non-blank line is its header, whose comma
count determines the number of fields. Later lines are merged only if together they form exactly
one record with that many fields. Otherwise each line is its own record, even if malformed, so an
unbalanced quote can't corrupt other lines. Record boundaries are computed from per-line counts
before any text is concatenated.
"""

from __future__ import annotations

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    every,
    explode,
    floor,
    format_string,
    isnotnull,
    left,
    length,
    lit,
    min_by,
    octet_length,
    raise_error,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from lapsewatch.functions import csv_text
from lapsewatch.operators.frames import explode_mappings
from lapsewatch.operators.slices import choose_slices, sort_key
from lapsewatch.sources.scratch import materialize

# A record is stored as a single value, which Spark copies several times while building a row.
MAX_RECORD_BYTES = 2**29
STRETCHES_PER_WINDOW = 100_000


class RecordTooLarge(ValueError):
    """Raised when a well-formed record is too large for a single task."""


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Assemble records from a DataFrame of ``file_name``, ``line_id`` and ``line_text``.

    Line IDs must increase within a file but may have gaps. Each record gets its first line's ID.
    """
    (slices,) = choose_slices(lines, lines.count(), [sort_key("file_name", "line_id")])
    chunk_window = Window.partitionBy("file_name", "chunk").orderBy("line_id")
    chunked_lines = slices.number(lines, "chunk").select(
        "file_name",
        col("file_name").alias("path"),
        "chunk",
        row_number().over(chunk_window).alias("position"),
        col("line_text").alias("text"),
        "line_id",
    )
    return records_from_chunks(chunked_lines, record_id="line_id")


def records_from_chunks(chunked_lines: DataFrame, record_id: str = "line") -> DataFrame:
    """Assemble records with the ``csv_records`` schema from lines in bounded-size chunks.

    Each line has its ``text``, its source file's ``path``, the ``file_name`` to report, a ``chunk``
    that increases within the file and a ``position`` that is consecutive within the chunk. By
    default a record's ID is its starting line number, counted across all files.
    """
    lines, chunks = _number_lines(chunked_lines)
    lines = lines.withColumn("record_id", col(record_id))
    text = col("text")
    # Materialize headers with the multiline records so header queries skip all other lines.
    headers = (
        chunks.select("header_line").dropna().distinct().select("*", "header_line")
    )
    span_lines = _find_multiline_spans(lines).select(
        explode(sequence("start", "end")).alias("line"), "start"
    )
    span_lines = materialize(span_lines.union(headers))
    assembled_df = _concat_record_lines(lines.join(span_lines, "line"))

    single_line_df = lines.filter(~col("is_blank")).join(
        span_lines, "line", "left_anti"
    )
    raw_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    columns = "record_id", "file_name", "is_header", raw_text.alias("raw_text")
    single_line_df = single_line_df.withColumn("is_header", lit(False))
    return single_line_df.select(*columns).unionByName(assembled_df.select(*columns))


def _number_lines(chunked_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized lines with line numbers and chunk stats, plus the per-chunk stats.

    An *edge* (``is_edge``) is a line with an odd number of quotes. A multiline record starts on
    one edge and ends on the next.
    """
    text = col("text")
    lines = materialize(
        chunked_lines.withColumns(
            {
                "quotes": csv_text.count_occurrences(text, '"'),
                "commas": csv_text.count_occurrences(text, ","),
                "is_blank": text.rlike(r"\A[ \t\r]*+\z"),
            }
        )
    ).withColumn("is_edge", col("quotes") % 2 == 1)

    non_blank_position = when(~col("is_blank"), col("position"))
    chunks = lines.groupBy("path", "chunk").agg(
        F.min("position").alias("first"),
        count("*").alias("lines"),
        count_if("is_edge").alias("edges"),
        F.min(non_blank_position).alias("first_filled"),
        min_by("commas", non_blank_position).alias("its_commas"),
    )

    # These windows process only one row per chunk.
    def sum_preceding(count_col: str, *partition_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy("path", "chunk")
        return F.sum(count_col).over(window) - col(count_col)

    file_window = Window.partitionBy("path")
    first_non_blank = col("first_filled") + col("shift")
    chunks = chunks.withColumn(
        "shift", sum_preceding("lines") + 1 - col("first")
    ).select(
        "path",
        "chunk",
        "shift",
        sum_preceding("edges", "path").alias("earlier_edges"),
        F.min(first_non_blank).over(file_window).alias("header_line"),
        min_by("its_commas", first_non_blank).over(file_window).alias("separators"),
    )
    chunks = materialize(chunks)
    line_number = col("position") + col("shift")
    lines = lines.join(chunks, ["path", "chunk"])
    return (
        lines.withColumns(
            {"line": line_number, "is_header": line_number == col("header_line")}
        ),
        chunks,
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` line numbers of every multiline record.

    Candidate span n (the ``stretch`` column) runs from a file's nth edge to the next. Each line
    containing a quote contributes its field separator count to its span, or null if the line is
    invalid in that position.
    """
    text, is_edge = col("text"), col("is_edge")
    unquoted_commas = csv_text.count_unquoted_commas(text)
    can_open = csv_text.opens_quote(text) & ~col("is_header")
    can_continue = when(is_edge, csv_text.closes_quote(text)).otherwise(
        csv_text.stays_quoted(text)
    )
    chunk_window = Window.partitionBy("path", "chunk").orderBy("line")
    running_edge_count = col("earlier_edges") + count_if(is_edge).over(chunk_window)
    line_stats = lines.filter(col("quotes") > 0).select(
        *("path", "chunk", "line", "is_edge", "earlier_edges", "separators"),
        when(is_edge & can_open, unquoted_commas).alias("if_first"),
        when(can_continue, col("commas") - unquoted_commas).alias("if_later"),
    )
    span_contributions = [
        {"stretch": col("edge_no") - is_edge.cast("int"), "added": col("if_later")},
        {"stretch": when(is_edge, col("edge_no")), "added": col("if_first")},
    ]
    is_record = (
        (count_if(is_edge) == 2)
        & every(isnotnull("added"))
        & (F.sum("added") == F.max("separators"))
    )
    spans = (
        line_stats.withColumn("edge_no", running_edge_count)
        .select(
            "path",
            "line",
            "is_edge",
            "separators",
            explode_mappings(span_contributions),
        )
        .filter(isnotnull("stretch"))
        .groupBy("path", "stretch")
        .agg(
            F.min("line").alias("start"),
            F.max("line").alias("end"),
            is_record.alias("is_record"),
        )
    )

    # Adjacent spans share an edge, so keep only every other span in a run of valid ones.
    span_id = col("stretch")
    is_valid = col("is_record")
    spans = materialize(spans).withColumns(
        {
            "part": floor(span_id / STRETCHES_PER_WINDOW),
            "miss": when(~is_valid, span_id),
        }
    )
    preceding_window = Window.partitionBy("path").orderBy("part")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = spans.groupBy("path", "part").agg(F.max("miss").alias("miss"))
    carryover_df = carryover_df.select(
        "path", "part", F.max("miss").over(preceding_window).alias("carry")
    )
    last_invalid_in_part = F.max("miss").over(
        Window.partitionBy("path", "part").orderBy("stretch")
    )
    return (
        spans.join(carryover_df, ["path", "part"])
        .withColumn("last_miss", coalesce(last_invalid_in_part, "carry"))
        .filter(is_valid & ((span_id - col("last_miss")) % 2 == 1))
        .select("start", "end")
    )


def _concat_record_lines(lines: DataFrame) -> DataFrame:
    """Concatenate lines by ``start`` and materialize the records, checking the size limit first."""
    group_cols = ["start", "file_name", "is_header"]
    record_bytes = F.sum(octet_length("text") + 1).over(Window.partitionBy(*group_cols))
    error_message = format_string("a record of %s has %s bytes", "file_name", "size")
    text = when(col("size") > MAX_RECORD_BYTES, raise_error(error_message)).otherwise(
        lines.text
    )
    sorted_lines = sort_array(collect_list(struct("line", text.alias("text"))))["text"]
    agg_exprs = F.min("record_id").alias("record_id"), array_join(
        sorted_lines, "\n"
    ).alias("text")
    try:
        return materialize(
            lines.withColumn("size", record_bytes).groupBy(*group_cols).agg(*agg_exprs)
        )
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise RecordTooLarge(error.getMessageParameters()["errorMessage"]) from None
