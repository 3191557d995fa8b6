"""Tests that reading CSV files in parallel splits keeps every record intact."""

import csv
import random
import re
from itertools import groupby

import pytest

from lapsewatch.ingest.records import CsvBatch, csv_file_records, with_fields
from lapsewatch.schemas import CSV_LINES, ITEMS, ORDERS, TEXT, Table, schema
from lapsewatch.sources import csv_files, csv_lines
from lapsewatch.sources.files import Location
from tests.compare import collect_rows, fetch_sql_rows
from tests.made_up import EDGE_CASE_TEXTS, write_rows

NOTES = Table("notes", schema(a=TEXT, b=TEXT, c=TEXT))


def parse_records_sequentially(lines: list[tuple[int, str, str]]) -> list[tuple]:
    """Parse sorted ``csv_file_lines`` rows into records line by line, as a reference result."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^,"\r\n]*)'
    records = []
    for file_name, file_lines in groupby(lines, lambda line: line[1]):
        line_ids, _, texts = zip(*file_lines)
        unbalanced_indices = [i for i, text in enumerate(texts) if text.count('"') % 2]
        next_unbalanced = dict(zip(unbalanced_indices, unbalanced_indices[1:]))
        record_regex = None
        last_consumed = -1
        for i, text in enumerate(texts):
            if i > last_consumed and text.strip(" \t\r"):
                candidate = "\n".join(texts[i : next_unbalanced.get(i, i) + 1])
                if record_regex and record_regex.fullmatch(
                    candidate.removesuffix("\r")
                ):
                    text, last_consumed = candidate, next_unbalanced.get(i, i)
                records.append(
                    (
                        line_ids[i],
                        file_name,
                        record_regex is None,
                        text.removesuffix("\r"),
                    )
                )
                record_regex = record_regex or re.compile(
                    f"{field_pattern}(?:,{field_pattern}){{{text.count(',')}}}"
                )
    return sorted(records)


def write_file(path, records, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([NOTES.columns, *records])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_reassembles_multiline_records_across_splits(
    spark, settings, tmp_path, line_end
):
    rng = random.Random(1)
    values = [*EDGE_CASE_TEXTS, "\n", '",\n,"', "many\nlines\n" * 300]
    records = [rng.choices(values, k=3) for _ in range(150)]
    write_file(tmp_path / "notes.csv", records, line_end)

    with settings({"spark.sql.files.maxPartitionBytes": "2500"}):
        file = Location(spark, tmp_path / "notes.csv")
        records_df = csv_files.read_records([file])
    assert (
        csv_files.resolve_header_layouts(records_df, {NOTES: file})[NOTES].columns
        == NOTES.columns
    )
    header, *data_rows = with_fields(records_df, NOTES).orderBy("record_id").collect()
    assert (header.is_header, header.fields) == (True, NOTES.columns)
    assert [row.fields for row in data_rows if not row.is_header] == records


def test_unbalanced_quote_corrupts_only_its_own_line(spark, tmp_path):
    # Synthetic corrupt lines mixed with valid ones.
    records = [
        "a,b,c",
        '1,"open,x',
        "2,fine,x",
        '3,"two\nlines",x',
        '4,5" disk,x',
        "5,fine,x",
    ]
    (tmp_path / "notes.csv").write_text("\n".join(records) + "\n\n")
    records_df = csv_files.read_records([Location(spark, tmp_path / "notes.csv")])
    assert dict(records_df.select("record_id", "raw_text").collect()) == dict(
        zip([1, 2, 3, 4, 6, 7], records)
    )


def test_preserves_quotes_whitespace_and_backslashes(spark, tmp_path):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a ,"\\#\té', k=rng.randint(1, 5))) for _ in range(3)]
        for _ in range(2_000)
    ]
    write_file(tmp_path / "notes.csv", records, "\r\n")
    parsed_df = with_fields(csv_files.read_folder_records(spark, str(tmp_path)), NOTES)
    assert [
        row.fields for row in parsed_df.orderBy("record_id").collect()[1:]
    ] == records


def test_valid_lines_between_unbalanced_quotes_are_not_merged(spark, tmp_path):
    # Two synthetic corrupt lines that would form one three-field record if merged.
    lines = [
        "id,zip,city,state",
        'a,1,"open,SP',
        *(f"s{i},1,town,SP" for i in range(1_000)),
    ]
    lines.append('z,1,town,S"')
    (tmp_path / "sellers.csv").write_text("\n".join(lines))
    records_df = csv_files.read_folder_records(spark, str(tmp_path)).orderBy(
        "record_id"
    )
    assert [row.raw_text for row in records_df.collect()] == lines


def test_oversized_record_raises_instead_of_truncating(spark, tmp_path, monkeypatch):
    write_file(tmp_path / "notes.csv", [["1", "many\nlines\n" * 20, "x"]])
    monkeypatch.setattr(csv_lines, "MAX_RECORD_BYTES", 200)
    with pytest.raises(
        csv_lines.RecordTooLarge, match="a record of notes.csv has 227 bytes"
    ):
        csv_files.read_folder_records(spark, str(tmp_path))


def test_records_from_stored_lines_match_sequential_parser(spark, market_dir):
    lines = fetch_sql_rows(
        market_dir, "FROM csv_file_lines ORDER BY file_name, line_id"
    )
    records_df = csv_file_records(spark, market_dir)
    assert sorted(collect_rows(records_df)) == parse_records_sequentially(lines)
    assert CsvBatch(records_df).split().filter("well_formed").count() > len(lines) / 3


def test_fuzzed_table_and_files_match_sequential_parser(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_lines, "STRETCHES_PER_WINDOW", 3)
    # Generate mostly corrupt files to cover every way quotes can pair up.
    rng, lines = random.Random(4), []
    (tmp_path / "files").mkdir()
    for file_index, header in enumerate(["a", "a,b", '"a,b,c', "a,b\r", None]):
        line_chars = (
            rng.choices(['"', '"', ",", "x", "\r", " "], k=i % 5) for i in range(3_000)
        )
        texts = [
            "",
            " \t\r",
            *([header, *map("".join, line_chars), *['"'] * 7] if header else []),
        ]
        lines += [
            (len(lines) + i, f"{file_index}.csv", text)
            for i, text in enumerate(texts, 1)
        ]
        (tmp_path / "files" / f"{file_index}.csv").write_text(
            "\n".join([*texts, ""]), newline=""
        )

    sparse_id_lines = [
        (line_id**2, file_name, text) for line_id, file_name, text in lines
    ]
    write_rows(
        tmp_path / "csv_file_lines.parquet",
        CSV_LINES,
        rng.sample(sparse_id_lines, len(lines)),
    )
    assert sorted(
        collect_rows(csv_file_records(spark, str(tmp_path)))
    ) == parse_records_sequentially(sparse_id_lines)
    with settings({"spark.sql.files.maxPartitionBytes": "1500"}):
        file_records_df = csv_files.read_folder_records(spark, str(tmp_path / "files"))
    assert sorted(collect_rows(file_records_df)) == parse_records_sequentially(lines)


def test_empty_input_returns_no_records(spark, tmp_path):
    assert csv_files.read_folder_records(spark, str(tmp_path)).collect() == []
    write_rows(tmp_path / "csv_file_lines.parquet", CSV_LINES, [])
    assert csv_file_records(spark, str(tmp_path)).collect() == []


def test_each_table_uses_first_file_with_matching_suffix(spark, tmp_path):
    file_names = [
        "b_orders_dataset.csv",
        "B_orders_dataset.csv",
        "A_orders_dataset.csv.bak",
    ]
    for file_name in (*file_names, "._orders_dataset.csv", "a_order_items_dataset.csv"):
        (tmp_path / file_name).touch()
    table_files = csv_files.find_table_files(spark, str(tmp_path))
    assert {table: file.name for table, file in table_files.items()} == {
        ORDERS: "B_orders_dataset.csv",
        ITEMS: "a_order_items_dataset.csv",
    }
