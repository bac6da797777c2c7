"""Exact percentiles and ranks computed from value counts to avoid a global sort of the input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.scaling.running import SortedGroups, total
from chatlake.scaling.skew import salted_join


def value_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, for use with the histogram aggregates grouped by ``keys``.

    Intended for durations in whole seconds, whose cardinality is bounded by the time range regardless of row
    count. ``extra_aggs`` are computed alongside the counts; rows with a null value contribute only to those.
    """
    counts = df.groupBy(*keys, value_column).agg(
        F.count(value_column).alias("occurrences"), *extra_aggs
    )
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(value_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumns(
        {
            "_at_or_below": F.sum("occurrences").over(running_window),
            "_size": F.sum("occurrences").over(group_window),
        }
    )


def histogram_percentile(value_column: str, percent: int) -> Column:
    """Return the nearest-rank percentile: the smallest value whose cumulative percentage reaches ``percent``."""
    return F.min(
        F.when(
            F.col("_at_or_below") * 100 >= F.col("_size") * percent, F.col(value_column)
        )
    )


def histogram_median(value_column: str) -> Column:
    """Return the group's median, averaging the two middle values when the count is even."""
    upper_median = F.min(
        F.when(F.col("_at_or_below") * 2 > F.col("_size"), F.col(value_column))
    )
    return (histogram_percentile(value_column, 50) + upper_median) / 2


def with_rank(df: DataFrame, rank_column: str, value: Column) -> DataFrame:
    """Add a global rank column: 1 plus the number of rows with a smaller value, or null if the value is null.

    ``df`` is scanned several times, so it should be materialized.
    """
    df = df.withColumn("_value", value)
    # Nulls form a separate group, so they do not affect other ranks, and they never match in the join.
    counts = df.groupBy(F.isnull("_value").alias("_is_null"), "_value").count()
    ranks = (
        SortedGroups.cut_all(counts, ["_is_null"], ["_value"])
        .with_preceding(smaller=total(F.col("count")))
        .rows()
    )
    ranks = ranks.select("_value", (F.col("smaller") + 1).alias(rank_column))
    return salted_join(df, ranks, ["_value"], "left").drop("_value")
