"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the
last return rows with the ``documents`` columns and pass through any extra columns, regardless of
name. Every stage processes texts of any length without truncation and returns an empty result for
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm import bpe, language, mixing, secret_scan, simhash
from lapsewatch.llm.corpus import read_table
from lapsewatch.sources.scratch import materialize, short_lived_tables


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labelled documents and drop those with no detected language.

    Null and empty texts are dropped. A null label only excludes the row from training.
    """
    model = language.fit_language_model(docs.filter(~language.is_held_out()))
    return language.filter_by_language_score(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Null and empty texts form one group. Duplicate rows are kept once, but all rows with a null id
    are retained.
    """
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the texts. All rows are kept; those without a match are unchanged."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source gets its target share of words.

    Null and empty texts are dropped, a null source is its own group, and duplicate rows count
    separately.
    """
    return mixing.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests to verify that they decode to the original text.

    Null and empty texts produce no ids, and duplicate rows are each encoded.
    """
    return bpe.encode_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared directory; only the last is retained.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with short_lived_tables() as retain:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return retain(final_stage(spark, docs, sf_dir))
