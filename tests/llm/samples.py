"""Sample documents for tests. All texts, languages and credentials are synthetic."""

from __future__ import annotations

import base64
import os
import random
import re
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm.bpe import RANKS_FILE
from lapsewatch.llm.pieces import SPLIT_PATTERN

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_id",
        "secrets",
        "masked",
        "kind",
        "start",
        "end",
        "owner",
        "fingerprint",
        "root",
    ),
    *(
        "component_id",
        "_salt",
        "size",
        "count",
        "bucket",
        "origin",
        "target",
        "copies",
        "ids",
    ),
    *(
        "score",
        "label",
        "statistics",
        "held_out",
        "found",
        "sections",
        "n_tokens",
        "a.b",
    ),
)

SYLLABLES = {
    "north": "kal vet ruk ska fjo ult mir þor".split(),
    "south": "ia lo mi sa que ña bel ción".split(),
    "east": "жу ра ко ние ст ва ли мо".split(),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12345 !?",
    "nul\0inside and\x1cseparators\x85too\xa0far\u2028apart\u3000here",
    "\ufeffÀÉ İstanbul ß 📦📦 日本語の文 e\u0301",
    "it's  they'll   've\n\n\nend  ",
    "<|endoftext|> is ordinary text",
)


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate random sentences in a synthetic language."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        starts_sentence = not words or words[-1].rstrip().endswith(".")
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(words).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, size: int) -> list[str]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    n_shingles = max(len(words) - size + 1, bool(words))
    return [" ".join(words[start : start + size]) for start in range(n_shingles)]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, empty, long and duplicate texts, ties and a repeated row."""
    languages = [*SYLLABLES] * 8
    rows = [
        (n, generate_text(n, 40 + n, lang), lang, f"s{n % 4}")
        for n, lang in enumerate(languages)
    ]
    rows += [
        (100 + n, text, None, "odd" if n % 2 else None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (-5, rows[0][1], "north", "s1"),
        (2**62, generate_text(1, 120_000), "north", "long"),
    ]
    return [
        *rows,
        rows[3],
        (None, generate_text(99, 30), "north", "s0"),
        (None, None, None, None),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow documents table from rows of ID and text, with optional language and source."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    records_with_length = [
        {**r, "n_chars": None if r["text"] is None else len(r["text"])} for r in records
    ]
    return pa.Table.from_pylist(records_with_length, DOCUMENT_SCHEMA)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    table = make_documents_table(rows)
    for name in CONFLICTING_COLUMN_NAMES if clashing else ():
        table = table.append_column(name, pa.repeat("extra", len(table)))
    return spark.createDataFrame(table).repartition(3)


def read_parquet_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def ranks(name: str = RANKS_FILE) -> dict[bytes, int]:
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def library_encoding(name: str = RANKS_FILE) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(name), special_tokens={}
    )
