"""Tests that the skew-handling utilities match their native Spark equivalents and distribute work across tasks."""

import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatlake.scaling.ranks import (
    histogram_median,
    histogram_percentile,
    value_histogram,
    with_rank,
)
from chatlake.scaling.running import SortedGroups, running_max, total
from chatlake.scaling.skew import (
    HotKeys,
    repeat_rows,
    salted_join,
    repartition_small_scan,
)
from chatlake.session import session_settings
from tests.support import assert_same_rows, sorted_rows

NUM_TASKS = 32


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    keys = rng.choices(
        [1, 2, None, *range(3, 30)], weights=[30, 10, 10, *[1] * 27], k=600
    )
    values = [rng.choice([None, *range(-5, 6)]) for _ in keys]
    return spark.createDataFrame(
        pa.table({"key": keys, "place": rng.sample(range(600), 600), "value": values})
    )


@pytest.fixture
def flood(spark, cluster_like):
    """Yield a skewed DataFrame in which half of the rows are duplicates of a single row."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(NUM_TASKS)}):
        key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
        yield spark.range(0, 20_000, 1, NUM_TASKS).select(
            key.alias("key"), F.lit(0).alias("place")
        )


def largest_task_share(df):
    partition_sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count(df.columns[-1]))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_hot_keys_including_null(spark):
    key = F.when(F.col("id") < 30_000, -1).when(
        F.col("id") >= 40_000, F.col("id") % 5_000
    )
    hot_keys = HotKeys.of(spark.range(100_000).select(key.alias("key")), "key")
    assert set(hot_keys.pieces) == {-1, None}
    assert hot_keys.pieces[-1] > hot_keys.pieces[None] > 1


def test_salted_join_preserves_unhashable_columns(spark, flood):
    nested_col = F.struct(F.array(F.create_map(F.lit("a"), "place")))
    complex_df = flood.withColumns(
        {"nested": nested_col, "json": F.parse_json(F.lit("[1]"))}
    )
    joined_df = salted_join(complex_df, spark.range(-1, 2).toDF("key"), ["key"])
    assert joined_df.columns == complex_df.columns and joined_df.count() == 10_001


def test_uniform_degree_graph_has_no_hot_keys_on_large_cluster(spark):
    degrees_df = spark.range(1_000_000).select(
        F.col("id").alias("node"), F.lit(3_000).alias("degree")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert HotKeys.from_counts(degrees_df, "node", "degree").pieces == {}


def test_hubs_are_replicated_in_proportion_to_degree(spark):
    hub_degrees = {0: 900_000_000, 1: 90_000_000, 2: 9_000_000, 3: 1_000_000}
    degree = F.coalesce(
        F.get(F.lit(list(hub_degrees.values())), F.col("id").cast("int")), F.lit(3_000)
    )
    degrees_df = spark.range(1_000_004).select(
        F.col("id").alias("node"), degree.alias("degree")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        hot_keys = HotKeys.from_counts(degrees_df, "node", "degree")
    replica_counts_df = (
        hot_keys.replicate(degrees_df.filter("node < 100"))
        .groupBy("node")
        .count()
        .filter("count > 1")
    )
    assert dict(sorted_rows(replica_counts_df)) == {
        node: edge_count // 50_000 for node, edge_count in hub_degrees.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, rows, cluster_like, how):
    lookup_df = spark.createDataFrame(
        pa.table({"key": [1, 1, 3, None, 99], "label": list("abcde")})
    )
    joined_df = HotKeys("key", {1: 5, 2: 2, None: 3}).join(
        rows, lookup_df, ["key"], how
    )
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_values", [(), (1,), (1, 2, None, 77), "all"])
def test_running_aggregates_match_native_window_functions(
    rows, cluster_like, hot_values
):
    sort_cols = [F.desc("place")]
    value = F.col("value")
    if hot_values == "all":
        groups = SortedGroups.cut_all(rows, ["key"], sort_cols)
    else:
        groups = SortedGroups.cut_hot(
            rows, HotKeys("key", dict.fromkeys(hot_values, 7)), sort_cols
        )
    is_new_max = F.coalesce(value > F.col("best"), F.lit(False))
    result = groups.with_preceding(
        sum=total(value), best=running_max(value)
    ).with_running(records=total(is_new_max))

    running_window = Window.partitionBy("key").orderBy(*sort_cols)
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.withColumns(
        {
            "sum": F.sum(value).over(preceding_window),
            "best": F.max(value).over(preceding_window),
        }
    ).fillna(0, ["sum"])
    assert_same_rows(
        result.rows(),
        expected_df.withColumn("records", F.count_if(is_new_max).over(running_window)),
    )


def test_row_numbering_distributes_duplicates_across_tasks(flood):
    groups = SortedGroups.cut_hot(flood, HotKeys.of(flood, "key"), ["place"])
    numbered_df = groups.with_preceding(number=total(F.lit(1))).rows()
    assert sorted_rows(numbered_df.filter("key = -1").select("number")) == [
        (number,) for number in range(10_000)
    ]
    assert (
        largest_task_share(
            numbered_df.withColumn("number", F.nullif("number", F.lit(-1)))
        )
        < 0.15
    )


def test_salted_join_distributes_duplicates_across_tasks(flood):
    lookup_df = flood.select("key").distinct()
    assert largest_task_share(flood.join(lookup_df, "key")) > 0.5
    assert largest_task_share(salted_join(flood, lookup_df, ["key"])) < 0.15


def test_repeat_rows_distributes_copies_across_tasks(spark, flood):
    counts_df = spark.createDataFrame(
        pa.table({"name": ["many", "one"], "copies": [10_001, 1]})
    )
    repeated_df = repeat_rows(counts_df, "copies", chunk_size=100)
    assert sorted_rows(repeated_df.groupBy("name").count()) == [
        ("many", 10_001),
        ("one", 1),
    ]
    assert largest_task_share(repeated_df) < 0.15


def test_repartitions_only_scans_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 1000, 1, parallelism)
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df
    assert (
        2
        * repartition_small_scan(
            partitioned_df.coalesce(1), "id"
        ).rdd.getNumPartitions()
        >= parallelism
    )


def test_percentiles_from_histograms_are_exact(rows):
    grouped_histogram = value_histogram(rows, ["key"], "value").groupBy("key")
    actual = grouped_histogram.agg(
        histogram_median("value"), histogram_percentile("value", 90)
    ).collect()
    input_rows = rows.collect()
    for key, median, p90 in actual:
        values = sorted(
            row.value for row in input_rows if row.key == key and row.value is not None
        )
        assert (median, p90) == (
            statistics.median(values),
            values[-(-len(values) * 9 // 10) - 1],
        )


def test_with_rank_matches_native_rank(rows, cluster_like):
    native_rank = (
        F.rank().over(Window.orderBy(F.asc_nulls_last("value"))).cast("bigint")
    )
    expected_df = rows.withColumn(
        "rank", F.when(F.col("value").isNotNull(), native_rank)
    )
    assert_same_rows(with_rank(rows, "rank", F.col("value")), expected_df)
