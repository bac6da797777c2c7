"""Conversation-level features. A conversation consists of all enhanced messages for one order.

Every feature is an aggregate with a small, fixed-size buffer. Partial aggregation runs before the shuffle,
so a skewed order with billions of messages costs no more than the same volume spread across many orders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.messages import (
    CUSTOMER_APPS,
    SENT,
    is_from_courier,
    is_from_customer_app,
    is_chat_starter,
    sender_side,
)
from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.orders import conversation_key
from chatlake.plain_sql import REPLIES_CTE, VALID_CTE
from chatlake.storage.datasets import write_parquet
from chatlake.storage.workspace import job_folder

STARTED_AT_COLUMN = "conversation_started_at"
DELAY_COLUMN = "first_responsetime_delay_seconds"
LAST_STAGE_COLUMN = "last_message_order_stage"


def side_aggregates(customer_apps: Sequence[str] = CUSTOMER_APPS) -> list[Column]:
    """Return aggregate expressions for the courier's and the customer's first message time and message count."""
    is_courier = is_from_courier()
    is_customer = is_from_customer_app(customer_apps)
    return [
        F.min(F.when(is_courier, F.col(SENT))).alias("first_courier_message"),
        F.min(F.when(is_customer, F.col(SENT))).alias("first_customer_message"),
        F.count_if(is_courier).alias("num_messages_courier"),
        F.count_if(is_customer).alias("num_messages_customer"),
    ]


def last_stage_sort_key() -> Column:
    """Return a struct whose minimum holds the latest message's ``stage``; ties sort by stage, nulls last."""
    stage = F.col("order_stage")
    return F.struct(
        (-F.col(SENT)).alias("recency"),
        stage.isNull().alias("no_stage"),
        stage.alias("stage"),
    )


def first_sender_sort_key() -> Column:
    """Return a struct whose minimum holds the earliest chat-start message's ``side``; ties go to the courier."""
    return F.when(
        is_chat_starter(),
        F.struct(F.col(SENT).alias("sent"), sender_side().alias("side")),
    )


def first_sender_sides(messages: DataFrame) -> DataFrame:
    """Return ``first_message_by`` for every chat-start message. An order may have none or several."""
    return messages.filter(is_chat_starter()).select(
        "order_id", sender_side().alias("first_message_by")
    )


def first_replies(messages: DataFrame, per_run: bool = False) -> DataFrame:
    """Return each conversation's start time, first sender and first response delay in seconds.

    The first response is the second sender's first message. Spark also applies the rank filter before the
    shuffle, so each task emits at most two senders per order.
    """
    keys = conversation_key(per_run)
    sender_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy("joined_at", "from_id")
    )
    senders = messages.groupBy(*keys, "from_id").agg(F.min(SENT).alias("joined_at"))
    first_two_senders = senders.withColumn("arrival", sender_rank).filter(
        F.col("arrival") <= 2
    )
    return first_two_senders.groupBy(*keys).agg(
        F.min("joined_at").alias(STARTED_AT_COLUMN),
        F.min(F.when(F.col("arrival") == 1, F.col("from_id"))).alias("first_from_id"),
        (
            F.min(F.when(F.col("arrival") == 2, F.col("joined_at")))
            - F.min("joined_at")
        ).alias(DELAY_COLUMN),
    )


def response_delays(messages: DataFrame) -> DataFrame:
    """Return each conversation's first response delay, or null if it has only one sender."""
    return first_replies(messages).select("order_id", DELAY_COLUMN)


def last_stages(messages: DataFrame) -> DataFrame:
    """Return the order stage of each conversation's latest message."""
    return messages.groupBy("order_id").agg(
        F.min(last_stage_sort_key())["stage"].alias(LAST_STAGE_COLUMN)
    )


def aggregates(
    messages: DataFrame, customer_apps: Sequence[str] = CUSTOMER_APPS
) -> DataFrame:
    """Return message counts and first and last message times for each conversation.

    In this dataset, ``last_message_order_stage`` is the lexicographic maximum, as downstream consumers
    expect. Use ``last_stages`` for the stage of the latest message.
    """
    return messages.groupBy("order_id").agg(
        *side_aggregates(customer_apps),
        F.min(SENT).alias(STARTED_AT_COLUMN),
        F.max(SENT).alias("last_message_time"),
        F.max("order_stage").alias(LAST_STAGE_COLUMN),
    )


def compare_delays(
    messages: DataFrame, customer_apps: Sequence[str] = CUSTOMER_APPS
) -> DataFrame:
    """Compare the absolute gap between the first courier and customer messages with the first response delay."""
    side_stats = messages.groupBy("order_id").agg(*side_aggregates(customer_apps))
    abs_delay = F.abs(F.col("first_courier_message") - F.col("first_customer_message"))
    return side_stats.join(response_delays(messages), "order_id").select(
        "order_id",
        abs_delay.alias("abs_delay_seconds"),
        DELAY_COLUMN,
        abs_delay.eqNullSafe(F.col(DELAY_COLUMN)).alias("agrees"),
    )


def first_message_senders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sender side (courier or customer) of each message flagged as a chat start.

    Flags are not validated or deduplicated, so an order may appear more than once or not at all.
    """
    return _write_dataset(
        first_sender_sides(read_valid_messages(spark, data_dir)),
        "first_senders",
        output_dir,
    )


def first_response_delays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the delay in seconds from each conversation's start to the second sender's first message.

    The delay is 0 if two senders share the earliest timestamp, and null if there is only one sender.
    """
    return _write_dataset(
        response_delays(read_valid_messages(spark, data_dir)), "delays", output_dir
    )


def last_message_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order stage of each conversation's latest message.

    Timestamp ties resolve to the smallest stage. A null stage is never filled from an earlier message.
    """
    return _write_dataset(
        last_stages(read_valid_messages(spark, data_dir)), "last_stage", output_dir
    )


def conversation_aggregates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each conversation's time range, and the first message time and message count per side.

    Messages from outside the courier app and ``CUSTOMER_APPS`` affect the time range, not the per-side metrics.
    """
    return _write_dataset(
        aggregates(read_valid_messages(spark, data_dir)), "aggregates", output_dir
    )


def abs_response_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the gap between the two sides' first messages is a valid proxy for the first response delay.

    Returns one row per conversation with both metrics. The comparison is null-safe.
    """
    return compare_delays(read_valid_messages(spark, data_dir))


def _write_dataset(df: DataFrame, dataset: str, output_dir: str | None) -> DataFrame:
    return write_parquet(
        df, f"{job_folder(df.sparkSession, 'features', output_dir)}/{dataset}"
    )


FIRST_SENDERS_SQL = f"""
WITH {VALID_CTE}
SELECT order_id, if(by_courier, 'courier', 'customer') AS first_message_by
FROM valid WHERE chat_started_by_message
"""

RESPONSE_DELAYS_SQL = f"""
WITH {VALID_CTE}, {REPLIES_CTE}
SELECT order_id, delay AS first_responsetime_delay_seconds FROM replies
"""

LAST_STAGES_SQL = f"""
WITH {VALID_CTE}
SELECT order_id, first(order_stage ORDER BY sent DESC, order_stage NULLS LAST) AS last_message_order_stage
FROM valid GROUP BY order_id
"""

AGGREGATES_SQL = f"""
WITH {VALID_CTE}
SELECT order_id,
       min(sent) FILTER (by_courier) AS first_courier_message,
       min(sent) FILTER (sender_app_type = 'Customer iOS') AS first_customer_message,
       count(*) FILTER (by_courier) AS num_messages_courier,
       count(*) FILTER (sender_app_type = 'Customer iOS') AS num_messages_customer,
       min(sent) AS conversation_started_at, max(sent) AS last_message_time,
       max(order_stage) AS last_message_order_stage
FROM valid GROUP BY order_id
"""

DELAY_COMPARISON_SQL = f"""
SELECT order_id, abs(first_courier_message - first_customer_message) AS abs_delay_seconds,
       first_responsetime_delay_seconds,
       abs_delay_seconds IS NOT DISTINCT FROM first_responsetime_delay_seconds AS agrees
FROM ({AGGREGATES_SQL}) JOIN ({RESPONSE_DELAYS_SQL}) USING (order_id)
"""
