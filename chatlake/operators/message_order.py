"""Per-message delays and recency ranks within a conversation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT
from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.features import STARTED_AT_COLUMN
from chatlake.plain_sql import VALID_CTE
from chatlake.scaling.running import SortedGroups, total
from chatlake.scaling.skew import HotKeys
from chatlake.sources.tables import find_hot_orders


def delays_from_opening(messages: DataFrame, hot_orders: HotKeys) -> DataFrame:
    """Return each message with its conversation's start time, first sender and, for replies, elapsed seconds."""
    row_number = F.row_number().over(
        Window.partitionBy("order_id").orderBy(SENT, "from_id")
    )
    # Spark also applies the rank filter before the shuffle, so each task emits one row per order.
    first_messages = (
        messages.withColumn("position", row_number)
        .filter(F.col("position") == 1)
        .select(
            "order_id",
            F.col(SENT).alias(STARTED_AT_COLUMN),
            F.col("from_id").alias("first_from_id"),
        )
    )
    joined = hot_orders.join(
        messages.select("order_id", "from_id", "to_id", SENT),
        first_messages,
        ["order_id"],
    )
    is_reply = F.col("from_id") != F.col("first_from_id")
    return joined.withColumn(
        "responsetime_delay_from_first",
        F.when(is_reply, F.col(SENT) - F.col(STARTED_AT_COLUMN)),
    )


def rank_newest_first(messages: DataFrame, hot_orders: HotKeys) -> DataFrame:
    """Rank each conversation's messages from newest to oldest, breaking ties by stage, then by sender."""
    columns = ["from_id", "order_stage", SENT]
    sort_order = [F.desc(SENT), F.asc_nulls_last("order_stage"), "from_id"]
    sorted_groups = SortedGroups.cut_hot(
        messages.select("order_id", *columns), hot_orders, sort_order
    )
    with_counts = sorted_groups.with_preceding(newer=total(F.lit(1))).rows()
    return with_counts.select(
        "order_id", (F.col("newer") + 1).alias("recency_rank"), *columns
    )


def response_delay_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's delay from the start of its conversation, to help debug response delays.

    The first sender has the earliest timestamp, with ties broken by smallest ID. Their messages have a null delay.
    """
    return delays_from_opening(
        read_valid_messages(spark, data_dir), find_hot_orders(spark, data_dir)
    )


def rank_messages_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank messages by recency within each conversation, so that a simple filter selects the latest N.

    Ranks start at 1 and have no gaps; duplicates get consecutive ranks.
    """
    return rank_newest_first(
        read_valid_messages(spark, data_dir), find_hot_orders(spark, data_dir)
    )


DELAYS_FROM_OPENING_SQL = f"""
WITH {VALID_CTE}
SELECT order_id, from_id, to_id, sent AS message_sent_timestamp,
       first(sent) OVER chat AS conversation_started_at, first(from_id) OVER chat AS first_from_id,
       if(from_id = first_from_id, NULL, sent - conversation_started_at) AS responsetime_delay_from_first
FROM valid
WINDOW chat AS (PARTITION BY order_id ORDER BY sent, from_id)
"""

NEWEST_FIRST_SQL = f"""
WITH {VALID_CTE}
SELECT order_id, row_number() OVER chat AS recency_rank, from_id, order_stage, sent AS message_sent_timestamp
FROM valid
WINDOW chat AS (PARTITION BY order_id ORDER BY sent DESC, order_stage NULLS LAST, from_id)
"""
