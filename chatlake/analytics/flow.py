"""Conversation flow metrics: turns, sessions, stage transitions and unanswered messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT, STAGES, is_from_courier, stage_number
from chatlake.functions.times import period_index
from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.sessions import SESSION_GAP, session_cte
from chatlake.plain_sql import VALID_CTE
from chatlake.scaling.running import SortedGroups, running_max, previous_row, total
from chatlake.scaling.skew import HotKeys
from chatlake.sources.tables import find_hot_orders


def compute_turns(messages: DataFrame, hot_orders: HotKeys) -> DataFrame:
    """Group consecutive messages from the same sender into turns, with the time since the previous turn."""
    is_new_turn = ~F.col("previous.from_id").eqNullSafe(F.col("from_id"))
    return (
        SortedGroups.cut_hot(
            messages.select("order_id", SENT, "from_id"), hot_orders, [SENT, "from_id"]
        )
        .with_preceding(previous=previous_row(SENT, "from_id"))
        .with_running(turn_number=total(is_new_turn))
        .rows()
        .groupBy("order_id", "turn_number", "from_id")
        .agg(
            F.min(SENT).alias("started_at"),
            F.max(SENT).alias("ended_at"),
            F.count("*").alias("messages"),
            F.max(F.when(is_new_turn, F.col(SENT) - F.col("previous")[SENT])).alias(
                "reply_seconds"
            ),
        )
    )


def sessionize_conversations(
    messages: DataFrame, hot_orders: HotKeys, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Split conversations into sessions, with each session's sender count and preceding idle time."""
    # Pre-aggregate by sender and time bucket. A bucket is only as wide as the gap, so it cannot span two sessions.
    spans = messages.groupBy(
        "order_id", period_index(SENT, gap_seconds).alias("slot"), "from_id"
    ).agg(
        F.min(SENT).alias("started_at"),
        F.max(SENT).alias("ended_at"),
        F.count("*").alias("messages"),
    )
    idle_seconds = F.col("started_at") - F.col("active_until")
    return (
        SortedGroups.cut_hot(spans.drop("slot"), hot_orders, ["started_at"])
        .with_preceding(active_until=running_max(F.col("ended_at")))
        .with_running(
            session_number=total(idle_seconds.isNull() | (idle_seconds > gap_seconds))
        )
        .rows()
        .groupBy("order_id", "session_number")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("messages").alias("messages"),
            F.count_distinct("from_id").alias("senders"),
            F.max(F.when(idle_seconds > gap_seconds, idle_seconds)).alias(
                "silence_seconds"
            ),
        )
    )


def compute_stage_transitions(messages: DataFrame, hot_orders: HotKeys) -> DataFrame:
    """Count transitions between known stages in consecutive messages, with the mean time between them."""
    stage_messages = messages.select(
        "order_id", SENT, stage_number().alias("stage")
    ).filter(F.col("stage") > 0)
    transitions = (
        SortedGroups.cut_hot(stage_messages, hot_orders, [SENT, "stage"])
        .with_preceding(previous=previous_row(SENT, "stage"))
        .rows()
        .filter(F.col("previous").isNotNull())
        .groupBy(F.col("previous.stage").alias("source"), "stage")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("conversations"),
            F.avg(F.col(SENT) - F.col("previous")[SENT]).alias("mean_gap_seconds"),
        )
    )
    return transitions.select(
        F.element_at(F.lit(list(STAGES)), F.col("source")).alias("from_stage"),
        F.element_at(F.lit(list(STAGES)), F.col("stage")).alias("to_stage"),
        "transitions",
        "conversations",
        "mean_gap_seconds",
        (
            F.col("transitions")
            / F.sum("transitions").over(Window.partitionBy("source"))
        ).alias("from_share"),
        (F.col("stage") < F.col("source")).alias("is_backward"),
    )


def find_waiting_conversations(messages: DataFrame, hot_orders: HotKeys) -> DataFrame:
    """Return the conversations with customer messages that no courier has replied to yet."""
    conversations = messages.groupBy("order_id").agg(
        F.max(F.when(is_from_courier(), F.col(SENT))).alias("last_courier_message"),
        F.bool_or(F.col("order_stage").eqNullSafe(STAGES[-1])).alias("was_delivered"),
        F.max(SENT).alias("ended_at"),
    )
    awaiting_reply = conversations.filter(
        ~F.col("last_courier_message").eqNullSafe(F.col("ended_at"))
    ).drop("ended_at")
    return (
        hot_orders.join(
            messages.filter(~is_from_courier()).select("order_id", SENT),
            awaiting_reply,
            ["order_id"],
        )
        .filter(
            F.col("last_courier_message").isNull()
            | (F.col(SENT) > F.col("last_courier_message"))
        )
        .groupBy("order_id", "last_courier_message", "was_delivered")
        .agg(F.count("*").alias("waiting_messages"), F.min(SENT).alias("waiting_since"))
        .select(
            "order_id",
            "waiting_messages",
            "waiting_since",
            "last_courier_message",
            "was_delivered",
        )
    )


def turn_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split conversations into turns to measure the time to every reply, not just the first.

    Messages are ordered by time, then sender. ``reply_seconds`` is null for a conversation's first turn.
    """
    return compute_turns(
        read_valid_messages(spark, data_dir), find_hot_orders(spark, data_dir)
    )


def conversation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize conversations on inactivity gaps longer than 30 minutes to find reopened cases.

    Returns one row per session, numbered from 1 within each order.
    """
    return sessionize_conversations(
        read_valid_messages(spark, data_dir), find_hot_orders(spark, data_dir)
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order stage transitions between consecutive messages; backward transitions are data quality issues.

    Only the three known stages are included. Timestamp ties are broken by stage order.
    """
    return compute_stage_transitions(
        read_valid_messages(spark, data_dir), find_hot_orders(spark, data_dir)
    )


def awaiting_courier_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders in which a customer is still waiting for a courier reply.

    Messages from any non-courier app count as customer messages. A courier message in the same second counts as
    a reply.
    """
    return find_waiting_conversations(
        read_valid_messages(spark, data_dir), find_hot_orders(spark, data_dir)
    )


TURNS_SQL = f"""
WITH {VALID_CTE},
marked AS (
    SELECT *, from_id IS DISTINCT FROM lag(from_id) OVER (PARTITION BY order_id ORDER BY sent, from_id) AS opens
    FROM valid
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY order_id ORDER BY sent, from_id) AS turn_number
    FROM marked
)
SELECT order_id, turn_number, from_id, min(sent) AS started_at, max(sent) AS ended_at, count(*) AS messages,
       started_at - lag(ended_at) OVER (PARTITION BY order_id ORDER BY turn_number) AS reply_seconds
FROM numbered GROUP BY order_id, turn_number, from_id
"""

CONVERSATION_SESSIONS_SQL = f"""
WITH {VALID_CTE}, {session_cte("valid", "order_id")}
SELECT order_id, session_number, min(sent) AS started_at, max(sent) AS ended_at, count(*) AS messages,
       count(DISTINCT from_id) AS senders,
       started_at - lag(ended_at) OVER (PARTITION BY order_id ORDER BY session_number) AS silence_seconds
FROM in_sessions GROUP BY order_id, session_number
"""

TRANSITIONS_SQL = f"""
WITH {VALID_CTE},
steps AS (
    SELECT order_id, lag(order_stage) OVER chat AS from_stage, order_stage AS to_stage,
           sent - lag(sent) OVER chat AS gap, place < lag(place) OVER chat AS is_backward
    FROM (SELECT *, list_position({list(STAGES)}, order_stage) AS place FROM valid WHERE place > 0)
    WINDOW chat AS (PARTITION BY order_id ORDER BY sent, place)
)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT order_id) AS conversations,
       avg(gap) AS mean_gap_seconds, count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS from_share,
       is_backward
FROM steps WHERE from_stage IS NOT NULL GROUP BY from_stage, to_stage, is_backward
"""

WAITING_CONVERSATIONS_SQL = f"""
WITH {VALID_CTE},
waiting AS (
    SELECT order_id, count(*) AS waiting_messages, min(sent) AS waiting_since
    FROM valid asked
    WHERE NOT EXISTS (FROM valid WHERE order_id = asked.order_id AND by_courier AND sent >= asked.sent)
    GROUP BY order_id
)
SELECT waiting.*, max(sent) FILTER (by_courier) AS last_courier_message,
       count(*) FILTER (order_stage = 'DELIVERED') > 0 AS was_delivered
FROM waiting JOIN valid USING (order_id) GROUP BY ALL
"""
