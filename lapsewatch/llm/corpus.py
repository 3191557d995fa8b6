"""Corpus readers and column helpers shared across operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_count

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``; false for a null ID."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read the tokenizer file at ``path``, defaulting to ``$TOKENIZER_DIR/<default_name>``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_text(
        "utf-8"
    )
