"""Mix sources according to target weights, with word-level precision.

Each source is repeated for as many full epochs as its target allows. To fill the remaining budget,
documents are counted by exact size, a knapsack solver decides how many of each size get an extra
copy, and a seeded hash selects them. A solver task receives one row per distinct size in a source,
never the documents themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from lapsewatch.llm.corpus import read_table, word_count
from lapsewatch.llm.subset_sum import fit_budget
from lapsewatch.llm.workers import prepare_workers
from lapsewatch.operators.frames import first_match
from lapsewatch.operators.slices import nulls_last
from lapsewatch.operators.windows import with_row_number
from lapsewatch.session import get_shuffle_partitions
from lapsewatch.sources.scratch import materialize

MAX_REPEATS = 3
SEED = 42

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
WeightsFn = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> WeightsFn:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            (col("source").eqNullSafe(name), lit(w)) for name, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(first_match(cases), lit(0.0)))

    return add_weights


def cyclic_weights(*weights: float) -> WeightsFn:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, "place", [nulls_last("source")])
        index = ((col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn("weight", get(lit(list(weights)), index)).drop(
            "place"
        )

    return add_weights


DEFAULT_WEIGHTS = cyclic_weights(5.0, 2.0, 1.0)


def with_source_targets(
    sources: DataFrame, total: float | None, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` size to a DataFrame with ``source_size`` and ``weight``.

    ``total`` is allocated by weight and defaults to the combined size of the sources. Each target
    is capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight
    until no target exceeds its cap.
    """
    sources = materialize(sources)
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = (max_repeats * col("source_size")).cast("double")

    scale = 0.0
    while True:
        is_capped = scale * col("weight") >= cap
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or (total - capped_total) / uncapped_weight <= scale:
            return sources.withColumn("target", least(cap, scale * col("weight")))
        scale = (total - capped_total) / uncapped_weight


def plan_mix(
    docs: DataFrame,
    weights: WeightsFn = DEFAULT_WEIGHTS,
    *,
    size: Column | str | None = None,
    total: float | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Return each row of ``docs`` as the struct ``row``, with its number of ``copies`` in the mix.

    The result also has the row's ``size`` and its source's ``source_size`` and ``target``. The size
    defaults to the word count of ``text``; a token count also works.

    Rows with a null or non-positive size, such as null or empty texts, get size 0 and no copies.
    Documents are never truncated. A null source is treated as its own source, duplicate rows count
    separately, and empty input gives empty output. Selection among rows of equal size depends on
    their ids and the seed, not on partitioning. Columns inside ``row`` may have any names.
    """
    n_buckets = get_shuffle_partitions(docs.sparkSession)
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 32)
    size = word_count("text") if size is None else greatest(size, lit(0)).cast("long")
    # Buckets are hash ranges, so they split a skewed size without changing which rows are selected.
    # Wrapping the source in a struct makes the join key null-safe.
    keyed_docs = docs.select(
        struct("*").alias("row"),
        struct("source").alias("origin"),
        size.alias("size"),
        shiftright(sample_hash * n_buckets, 32).alias("bucket"),
        sample_hash.alias("draw"),
    )
    bucket_keys = ["origin", "size", "bucket"]
    counts = materialize(keyed_docs.groupBy(*bucket_keys).count())

    source_size = F.sum(col("size") * col("count")).alias("source_size")
    sources = weights(counts.groupBy("origin.source").agg(source_size))
    targets = with_source_targets(sources, total, max_repeats).select(
        struct("source").alias("origin"), "source_size", "target"
    )
    histogram = counts.groupBy("origin", "size").agg(F.sum("count").alias("count"))
    quotas = _quotas_by_size(histogram.join(targets, "origin"), seed)

    bucket_window = Window.partitionBy("origin", "size").orderBy("bucket")
    remaining = col("extra") - (F.sum("count").over(bucket_window) - col("count"))
    # Force sort-merge joins: count tables are so small on disk that Spark would broadcast far too
    # many rows. The window functions need the same shuffles anyway.
    quotas = (
        counts.hint("merge")
        .join(quotas, ["origin", "size"])
        .withColumn("extra", remaining)
    )

    rank = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("draw", "row.doc_id")
    )
    copies = col("epochs") + (rank <= col("extra")).cast("int")
    return keyed_docs.join(materialize(quotas).hint("merge"), bucket_keys).select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def mix_documents(
    docs: DataFrame, weights: WeightsFn = DEFAULT_WEIGHTS, **options
) -> DataFrame:
    """Return each row of ``docs`` unchanged, once per copy assigned by ``plan_mix``."""
    plan = plan_mix(docs, weights, **options)
    return plan.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes when source weights cycle through 5, 2, 1."""
    docs = read_table(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(materialize(docs), size="size").select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "row.source",
    )


def _quotas_by_size(histogram: DataFrame, seed: int) -> DataFrame:
    """Compute the number of full ``epochs`` and of ``extra`` documents per source and size."""
    prepare_workers(histogram.sparkSession)

    def compute_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending")])
        sizes = group["size"].to_numpy()
        counts = group["count"].to_numpy()
        target, source_size, source_seed = (
            group[name][0].as_py() for name in ("target", "source_size", "seed")
        )
        epochs, budget = divmod(target, max(source_size, 1))
        is_nonempty = sizes > 0
        extra = np.zeros(len(sizes), np.int64)
        rng = np.random.default_rng(abs(source_seed))
        extra[is_nonempty] = fit_budget(
            sizes[is_nonempty], counts[is_nonempty], budget, rng
        )
        group = group.append_column(
            "epochs", pa.array(int(epochs) * is_nonempty, pa.int32())
        )
        return group.append_column("extra", pa.array(extra))

    seeded = histogram.withColumn("seed", xxhash64(lit(seed), "origin"))
    schema = seeded.schema.toNullable().add("epochs", "integer").add("extra", "long")
    return (
        seeded.groupBy("origin")
        .applyInArrow(compute_quotas, schema)
        .drop("count", "seed")
    )
