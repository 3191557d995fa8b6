"""Compare the parallel operators with the single-task Spark built-ins they replace."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    ntile,
    percentile,
    spark_partition_id,
)

from lapsewatch.operators import grouping, quantiles
from lapsewatch.operators.ranks import assign_rank_buckets, even_sizes, with_tiles
from lapsewatch.operators.serial import with_surrogate_key
from lapsewatch.operators.sketches import frequent_values
from lapsewatch.operators.slices import choose_slices, nulls_last, sort_key
from lapsewatch.operators.windows import (
    max_aggregate,
    sliced_window,
    min_aggregate,
    total,
    with_row_number,
)
from lapsewatch.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows

N_ROWS = 6_000


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed data: a hot key with a third of the rows, a null key and mostly tied values."""
    return materialize(
        spark.range(N_ROWS).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 11 > 0 THEN string(id % 700) END AS grp",
            "CASE WHEN id % 10 < 7 THEN 1 WHEN id % 10 < 9 THEN hash(id) % 500 END AS value",
        )
    )


@pytest.mark.parametrize("partition_by", [["grp"], []], ids=["grouped", "whole table"])
def test_sliced_window_matches_builtin_window(lopsided, partition_by):
    ordered_window = Window.partitionBy(*partition_by).orderBy(
        asc_nulls_last("value"), "id"
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_window = Window.partitionBy(*partition_by)
    expected_df = lopsided.select(
        "*",
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.max("id").over(preceding_window),
        F.min("value").over(partition_window),
        F.count("*").over(partition_window),
    )
    actual_df = sliced_window(
        lopsided,
        partition_by,
        [nulls_last("value"), "id"],
        before={"sum": total("value"), "max": max_aggregate("id")},
        overall={"min": min_aggregate("value"), "size": total(lit(1))},
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_row_number_distributes_hot_key_across_partitions(lopsided, settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(
            lopsided, "n", ["value", "id"], partition_by=["grp"]
        )
        rows = numbered_df.select(
            "grp", "n", spark_partition_id().alias("task")
        ).collect()
    hot_key_rows = [row for row in rows if row.grp == "hot"]
    assert sorted(row.n for row in hot_key_rows) == list(
        range(1, len(hot_key_rows) + 1)
    )
    assert len({row.task for row in hot_key_rows}) >= 4


def test_slices_are_balanced_with_many_ties(lopsided, monkeypatch):
    monkeypatch.setattr("lapsewatch.operators.slices.ROWS_PER_SLICE", 1)
    (slices,) = choose_slices(lopsided, N_ROWS, [sort_key("value", "id")])
    sizes = [
        row["count"]
        for row in slices.number(lopsided, "s").groupBy("s").count().collect()
    ]
    assert max(sizes) < 3 * N_ROWS / len(sizes) < N_ROWS / 8


def test_row_number_scales_to_thousands_of_slices(spark, settings, monkeypatch):
    monkeypatch.setattr("lapsewatch.operators.slices.ROWS_PER_SLICE", 1)
    df = spark.range(100_000).selectExpr("id", "id % 2 AS grp")
    with settings({"spark.sql.shuffle.partitions": "1000"}):
        numbered_df = with_row_number(df, "n", ["id"], partition_by=["grp"])
        assert numbered_df.filter("n = id div 2 + 1").count() == 100_000


@pytest.mark.parametrize(
    ("n_rows", "tiles"), [(0, 5), (3, 5), (1_003, 1), (1_003, 4), (6_000, 7)]
)
def test_tiles_match_ntile(lopsided, n_rows, tiles):
    df = lopsided.filter(col("id") < n_rows)
    expected_df = df.select(
        "*",
        ntile(tiles).over(Window.orderBy(asc_nulls_last("value"), "id")),
        ntile(tiles).over(Window.orderBy("grp", "id")),
    )
    sort_keys = {"a": sort_key(nulls_last("value"), "id"), "b": sort_key("grp", "id")}
    assert_same_rows(
        collect_rows(with_tiles(df, tiles, sort_keys)), collect_rows(expected_df)
    )


def test_rank_buckets_can_be_empty_at_any_position(lopsided):
    (bucket,) = assign_rank_buckets(
        lopsided, [sort_key("id")], [0, 10, 0, N_ROWS - 10, 0]
    )
    assert dict(lopsided.groupBy(bucket).count().collect()) == {1: 10, 3: N_ROWS - 10}


def test_even_sizes_puts_larger_buckets_first():
    assert even_sizes(13, 5) == [3, 3, 3, 2, 2]
    with pytest.raises(ValueError):
        even_sizes(13, 0)


def test_exact_quantiles_match_percentile(lopsided):
    probabilities = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    actual_df = quantiles.exact_quantiles(lopsided, ["grp"], "value", probabilities)
    expected_df = (
        lopsided.dropna(subset="value")
        .groupBy("grp")
        .agg(
            *(
                percentile("value", probability)
                for probability in probabilities.values()
            )
        )
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize("n_values", [4, 3 * quantiles.MAX_VALUES_PER_TASK])
def test_median_is_exact_for_small_and_large_inputs(spark, n_values):
    assert quantiles.exact_median(spark.range(n_values), "id") == (n_values - 1) / 2


def test_surrogate_keys_are_stable_across_file_splits(spark, settings, tmp_path):
    duplicates_df = spark.range(0, 3_000, numPartitions=3).selectExpr("id % 5 AS value")
    duplicates_df.write.option("parquet.block.size", 256).parquet(
        str(tmp_path / "rows")
    )

    def read_keyed_rows():
        return sorted(
            collect_rows(
                with_surrogate_key(spark.read.parquet(str(tmp_path / "rows")), "n")
            )
        )

    unsplit_rows = read_keyed_rows()
    assert unsplit_rows == [(n + 1, n % 5) for n in range(3_000)]
    with settings({"spark.sql.files.maxPartitionBytes": "512"}):
        assert read_keyed_rows() == unsplit_rows


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, settings
):
    hot_key_sql = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 4 = 3 THEN -3"
    df = spark.range(200_000).selectExpr(f"{hot_key_sql} ELSE id END AS key")
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        n_values, frequent_items = frequent_values(df, "key", 0.0075).first()
    assert n_values == 200_000
    assert [item for item, _ in frequent_items] == ["-3", "-1"]
    assert [count for _, count in frequent_items] == pytest.approx(
        [49_600, 2_000], abs=250
    )


@pytest.mark.parametrize("key", [["id"], ["grp"], ["grp", "value"]], ids="-".join)
def test_high_cardinality_aggregation_matches_groupby_with_small_partitions(
    lopsided, monkeypatch, key
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 200)
    aggregates = F.count("*").alias("n"), F.sum("id").alias("total")
    actual_df = grouping.aggregate_high_cardinality(lopsided, key, *aggregates)
    assert_same_rows(
        collect_rows(actual_df), collect_rows(lopsided.groupBy(*key).agg(*aggregates))
    )
    assert (
        max(
            size
            for _, size in actual_df.groupBy(spark_partition_id()).count().collect()
        )
        < 300
    )
