"""Sessionization: a new session starts when inactivity exceeds ``gap`` seconds.

Spans that start in the same ``gap``-second bucket always belong to one session. Activity is therefore pre-aggregated
to one row per bucket, which limits each key's window partition to 17,520 half-hour buckets per year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.times import MINUTE, period_index

SESSION_GAP = 30 * MINUTE


def merge_spans(spans: DataFrame, key: str, gap: int = SESSION_GAP) -> DataFrame:
    """Merge spans (``started_at``, ``ended_at``, ``messages``) into one row per session.

    A span is a single message or a previously computed session.
    """
    window = Window.partitionBy(key).orderBy("slot")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = (
        _aggregate_spans(
            spans.withColumn("slot", period_index("started_at", gap)), key, "slot"
        )
        .withColumn("follows_silence", F.col("started_at") - previous_max_end > gap)
        .withColumn("session", F.count_if("follows_silence").over(window))
    )
    return _aggregate_spans(sessionized, key, "session").drop("session")


def _aggregate_spans(spans: DataFrame, *keys: str) -> DataFrame:
    return spans.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("messages").alias("messages"),
    )


def session_cte(messages_table: str, key: str) -> str:
    """Return the reference SQL CTE ``in_sessions``, which adds a per-key ``session_number`` to each message."""
    return f"""in_sessions AS (
    SELECT *, 1 + count(*) FILTER (gap > {SESSION_GAP}) OVER (PARTITION BY {key} ORDER BY sent) AS session_number
    FROM (SELECT *, sent - lag(sent) OVER (PARTITION BY {key} ORDER BY sent) AS gap FROM {messages_table})
)"""
