"""Approximate aggregations that use fixed-size sketches where exact results would need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.analytics.replies import read_city_replies
from chatlake.functions.messages import SENT
from chatlake.functions.times import utc_date, utc_month
from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.features import DELAY_COLUMN
from chatlake.operators.orders import order_cities
from chatlake.scaling.skew import HotKeys, frequent_values, sketch_merge_bucket
from chatlake.sources.tables import find_hot_orders, read_chat_messages, read_orders
from chatlake.storage.datasets import write_parquet
from chatlake.storage.workspace import job_folder

# HyperLogLog with 2**14 registers has a standard error of 0.8% and uses at most 16 KiB.
HLL_PRECISION = 14
# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 1000


def estimate_monthly_distinct_counts(messages: DataFrame) -> DataFrame:
    """Estimate distinct conversations, customers and couriers per month, plus a grand total with a null month."""
    metric_columns = {
        "approx_conversations": "order_id",
        "approx_customers": "customer_id",
        "approx_couriers": "courier_id",
    }
    sketches = messages.groupBy(
        utc_month(SENT).alias("sent_month"), sketch_merge_bucket()
    ).agg(
        F.count("*").alias("messages"),
        *[
            F.hll_sketch_agg(column, HLL_PRECISION).alias(name)
            for name, column in metric_columns.items()
        ],
    )
    # Emit each sketch for its month and for the grand total. A placeholder row ensures a total even for empty input.
    rollup_sketches = sketches.withColumn(
        "sent_month", F.explode(F.array("sent_month", F.lit(None)))
    )
    total_placeholder = messages.sparkSession.range(1, numPartitions=1).toDF("messages")
    return (
        rollup_sketches.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("sent_month")
        .agg(
            F.sum("messages").alias("messages"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_columns
            ],
        )
    )


def estimate_delay_percentiles(
    replies: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate first reply delay percentiles per city. Each estimate is an observed value."""
    estimates = F.approx_percentile(
        DELAY_COLUMN,
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    return (
        replies.filter(F.col(DELAY_COLUMN).isNotNull())
        .groupBy("city_code")
        .agg(
            F.count("*").alias("answered"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("by_level"),
        )
        .select(
            "*", F.explode("by_level").alias("percentile_level", "approx_delay_seconds")
        )
        .select("city_code", "percentile_level", "answered", "approx_delay_seconds")
    )


def build_daily_customer_sketches(
    messages: DataFrame, orders: DataFrame, hot_orders: HotKeys
) -> DataFrame:
    """Return one row per city and day with its message count and an HLL sketch of its ``customers``."""
    with_customer = messages.filter(F.col("customer_id").isNotNull())
    daily_counts = with_customer.groupBy(
        "order_id", "customer_id", utc_date(SENT).alias("sent_date")
    ).count()
    return (
        hot_orders.join(daily_counts, order_cities(orders), ["order_id"], "left")
        .groupBy("city_code", "sent_date")
        .agg(
            F.sum("count").alias("messages"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        )
    )


def estimate_rolling_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per city over the 28 days ending on each date."""
    rolling_window = (
        Window.partitionBy("city_code")
        .orderBy(F.unix_date("sent_date"))
        .rangeBetween(-27, 0)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers").over(rolling_window))
    return sketches.select(
        "city_code", "sent_date", "messages", estimate.alias("approx_customers_28d")
    )


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and couriers per month to profile a large input in one pass.

    The row with a null month is the grand total. Message counts are exact.
    """
    return estimate_monthly_distinct_counts(read_valid_messages(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of first reply delay per city.

    Each estimate is an observed delay close in rank to the exact percentile.
    """
    return estimate_delay_percentiles(read_city_replies(spark, data_dir))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent order and account IDs in the messages to detect data skew early.

    Every non-null value in at least ``min_share`` of all rows is reported. Invalid messages are included.
    """
    key_columns = ["order_id", "courier_id", "customer_id", "from_id"]
    hot_keys = frequent_values(
        read_chat_messages(spark, data_dir), key_columns, min_share
    ).dropna(subset=["key_value"])
    return hot_keys.withColumnsRenamed(
        {"approx_rows": "approx_messages", "total_rows": "total_messages"}
    )


def approx_rolling_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct customers who chatted in each city over a rolling 28-day window.

    One sketch is stored per city and day, and the rolling estimates are computed from those sketches alone.
    """
    messages = read_valid_messages(spark, data_dir)
    orders = read_orders(spark, data_dir)
    sketches = build_daily_customer_sketches(
        messages, orders, find_hot_orders(spark, data_dir)
    )
    path = f"{job_folder(spark, 'sketches', output_dir)}/daily_customers"
    return estimate_rolling_distinct_customers(write_parquet(sketches, path))
