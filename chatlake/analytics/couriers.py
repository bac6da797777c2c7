"""Courier metrics based on threads. A thread is the set of messages with the same courier and order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT, is_from_courier
from chatlake.operators.enhance import read_valid_messages
from chatlake.plain_sql import VALID_CTE
from chatlake.scaling.ranks import histogram_median, value_histogram, with_rank
from chatlake.scaling.running import SortedGroups, previous_row, total
from chatlake.scaling.skew import HotKeys
from chatlake.sources.tables import find_hot_orders
from chatlake.storage.workspace import materialize

THREAD_KEY = ["order_id", "courier_id"]


def aggregate_threads(messages: DataFrame) -> DataFrame:
    """Return one row per thread with its time span, message counts and each side's first message time."""
    return (
        messages.filter(F.col("courier_id").isNotNull())
        .groupBy(*THREAD_KEY)
        .agg(
            F.min(SENT).alias("started_at"),
            F.max(SENT).alias("ended_at"),
            F.min(F.when(is_from_courier(), F.col(SENT))).alias("first_own_at"),
            F.min(F.when(~is_from_courier(), F.col(SENT))).alias("asked_at"),
            F.count("*").alias("messages"),
            F.count_if(is_from_courier()).alias("own_messages"),
        )
    )


def build_courier_scorecard(messages: DataFrame, hot_orders: HotKeys) -> DataFrame:
    """Count each courier's threads with a customer message and those answered, and rank couriers by median wait."""
    threads = aggregate_threads(messages).select(*THREAD_KEY, "asked_at")
    courier_messages = messages.filter(is_from_courier()).select(*THREAD_KEY, SENT)
    wait_seconds = F.when(
        F.col(SENT) >= F.col("asked_at"), F.col(SENT) - F.col("asked_at")
    )
    replies = (
        hot_orders.join(courier_messages, threads, THREAD_KEY)
        .groupBy(*THREAD_KEY)
        .agg(F.min(wait_seconds).alias("wait"), F.count("*").alias("own_messages"))
    )
    metrics = {
        "threads": F.count("*"),
        "messages_sent": F.coalesce(F.sum("own_messages"), F.lit(0)),
        "asked": F.count("asked_at"),
        "answered": F.count("wait"),
    }
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    courier_stats = (
        value_histogram(
            threads.join(replies, THREAD_KEY, "left"),
            ["courier_id"],
            "wait",
            *agg_exprs,
        )
        .groupBy("courier_id")
        .agg(
            *[F.sum(name).alias(name) for name in metrics],
            histogram_median("wait").alias("median_wait_seconds"),
        )
    )
    return with_rank(
        materialize(courier_stats, "couriers"),
        "speed_rank",
        F.col("median_wait_seconds"),
    )


def overlapping_threads(messages: DataFrame) -> DataFrame:
    """Return the threads that overlap other threads of the same courier, with the number of overlaps.

    A sweep line avoids a self-join: count the other threads that start by a thread's end, then subtract
    those that end before its start.
    """
    spans = _materialize_thread_spans(messages)
    events = spans.select(
        *THREAD_KEY,
        F.posexplode(F.array("started_at", "ended_at")).alias("is_end", "second"),
    )
    running_counts = (
        SortedGroups.cut_hot(
            events, HotKeys.of(spans, "courier_id"), ["second", "is_end"]
        )
        .with_preceding(
            started_before=total(1 - F.col("is_end")),
            ended_before=total(F.col("is_end")),
        )
        .rows()
    )
    overlap_contribution = F.when(
        F.col("is_end") == 1, F.col("started_before")
    ).otherwise(-F.col("ended_before"))
    return (
        running_counts.groupBy("courier_id", "order_id")
        .agg(
            F.min("second").alias("started_at"),
            F.max("second").alias("ended_at"),
            (F.sum(overlap_contribution) - 1).alias("overlapping_threads"),
        )
        .filter(F.col("overlapping_threads") > 0)
    )


def find_handovers(messages: DataFrame) -> DataFrame:
    """Return one row for each courier after an order's first, numbered in order of appearance."""
    spans = _materialize_thread_spans(messages)
    sequenced_threads = (
        SortedGroups.cut_hot(
            spans, HotKeys.of(spans, "order_id"), ["started_at", "courier_id"]
        )
        .with_preceding(
            handover_number=total(F.lit(1)),
            previous=previous_row("started_at", "courier_id", "ended_at"),
        )
        .rows()
    )
    return sequenced_threads.filter(F.col("handover_number") > 0).select(
        "order_id",
        "handover_number",
        "courier_id",
        F.col("previous.courier_id").alias("previous_courier_id"),
        F.col("started_at").alias("handed_over_at"),
        (F.col("started_at") - F.col("previous.ended_at")).alias("gap_seconds"),
    )


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the questions received, questions answered and median wait for each courier.

    Wait time is measured from a thread's first customer message to the courier's next message. ``speed_rank`` 1 is
    the shortest median wait.
    """
    return build_courier_scorecard(
        read_valid_messages(spark, data_dir), find_hot_orders(spark, data_dir)
    )


def courier_overlapping_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the threads that a courier handled concurrently with other threads.

    Threads overlap if they share at least one second; both endpoints are inclusive.
    """
    return overlapping_threads(read_valid_messages(spark, data_dir))


def courier_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each handover, where a new courier appears in an order's chat.

    A returning courier is not counted again. ``gap_seconds`` is negative if the previous courier's thread ends
    after the handover.
    """
    return find_handovers(read_valid_messages(spark, data_dir))


def _materialize_thread_spans(messages: DataFrame) -> DataFrame:
    """Materialize thread spans, since their hot keys differ from those of messages and need a separate scan."""
    return materialize(
        aggregate_threads(messages).select(*THREAD_KEY, "started_at", "ended_at"),
        "threads",
    )


_THREADS_CTE = f"""{VALID_CTE},
threads AS (
    SELECT courier_id, order_id, min(sent) AS started_at, max(sent) AS ended_at,
           min(sent) FILTER (NOT by_courier) AS asked_at, count(*) FILTER (by_courier) AS own_messages
    FROM valid WHERE courier_id IS NOT NULL GROUP BY ALL
)"""

SCORECARD_SQL = f"""
WITH {_THREADS_CTE},
waits AS (
    SELECT *, (SELECT min(sent) FROM valid
               WHERE courier_id = t.courier_id AND order_id = t.order_id AND by_courier AND sent >= asked_at
              ) - asked_at AS wait
    FROM threads t
)
SELECT courier_id, count(*) AS threads, sum(own_messages)::BIGINT AS messages_sent, count(asked_at) AS asked,
       count(wait) AS answered, median(wait)::DOUBLE AS median_wait_seconds,
       if(answered > 0, rank() OVER (ORDER BY median_wait_seconds NULLS LAST), NULL) AS speed_rank
FROM waits GROUP BY courier_id
"""

OVERLAPPING_THREADS_SQL = f"""
WITH {_THREADS_CTE}
SELECT a.courier_id, a.order_id, a.started_at, a.ended_at, count(*) AS overlapping_threads
FROM threads a JOIN threads b ON a.courier_id = b.courier_id AND a.order_id <> b.order_id
WHERE a.started_at <= b.ended_at AND b.started_at <= a.ended_at
GROUP BY ALL
"""

HANDOVERS_SQL = f"""
WITH {_THREADS_CTE}
SELECT order_id, row_number() OVER succession - 1 AS handover_number, courier_id,
       lag(courier_id) OVER succession AS previous_courier_id, started_at AS handed_over_at,
       started_at - lag(ended_at) OVER succession AS gap_seconds
FROM threads
WINDOW succession AS (PARTITION BY order_id ORDER BY started_at, courier_id)
QUALIFY handover_number > 0
"""
