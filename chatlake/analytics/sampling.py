"""Deterministic stratified sampling of whole conversations, with an exact quota per city."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.orders import with_city
from chatlake.sources.tables import read_orders
from chatlake.storage.workspace import materialize

DOWNSAMPLING_FACTOR = 20


def sample_per_city(
    conversations: DataFrame, one_in: int = DOWNSAMPLING_FACTOR, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each city's n conversations, taking the smallest seeded order ID hashes.

    Row counts per hash bucket determine which buckets fill the quota. Only those are sorted, each independently,
    which avoids sorting an entire city. ``conversations`` is scanned several times and should be materialized.
    """
    # Use about as many buckets as conversations per bucket to keep the partitions of both windows small.
    bucket_bits = 1 + conversations.count().bit_length() // 2
    hashed = conversations.withColumn(
        "ticket", F.xxhash64(F.lit(seed), "order_id")
    ).withColumn(
        "lot",
        F.struct("city_code", F.shiftright("ticket", 64 - bucket_bits).alias("range")),
    )
    city_window = Window.partitionBy("lot.city_code")
    preceding_count = F.sum("count").over(city_window.orderBy("lot.range")) - F.col(
        "count"
    )
    bucket_quotas = (
        hashed.groupBy("lot")
        .count()
        .withColumn("city_conversations", F.sum("count").over(city_window))
        .withColumn(
            "places_left",
            F.ceil(F.col("city_conversations") / one_in) - preceding_count,
        )
        .filter(F.col("places_left") > 0)
    )
    return (
        hashed.join(bucket_quotas, "lot")
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("lot").orderBy("ticket", "order_id")
            ),
        )
        .filter(F.col("place") <= F.col("places_left"))
        .select(*conversations.columns, "city_conversations")
    )


def conversation_review_sample(
    spark: SparkSession, data_dir: str, one_in: int = DOWNSAMPLING_FACTOR, seed: int = 0
) -> DataFrame:
    """Deterministically sample each city's conversations for manual review, one in twenty by default.

    Each city's quota is rounded up. A different ``seed`` produces a different sample.
    """
    message_counts = (
        read_valid_messages(spark, data_dir)
        .groupBy("order_id")
        .agg(F.count("*").alias("messages"))
    )
    conversations = with_city(message_counts, read_orders(spark, data_dir)).select(
        "order_id", "city_code", "messages"
    )
    return sample_per_city(materialize(conversations, "conversations"), one_in, seed)
