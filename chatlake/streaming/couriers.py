"""Streaming courier tables built from raw messages in any order: unanswered message alerts and courier sessions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT, is_from_courier
from chatlake.functions.times import MINUTE, period_index
from chatlake.operators.enhance import enhance
from chatlake.operators.sessions import SESSION_GAP, merge_spans, session_cte
from chatlake.plain_sql import VALID_CTE
from chatlake.session import run_concurrently
from chatlake.sources.tables import read_chat_messages
from chatlake.storage.journal import pin_parameters
from chatlake.storage.tables import BatchTable, KeyedTable
from chatlake.storage.workspace import job_folder
from chatlake.streaming.job import (
    BACKFILL_PERIOD,
    LIVE_PERIOD,
    MergingJob,
    computed_once,
    affected_keys,
)
from chatlake.streaming.replay import BATCH_ROWS, BY_RUN_DATE, replay

REPLY_TIMEOUT_SECONDS = 5 * MINUTE


class UnansweredAlerts(MergingJob):
    """Maintains an alert for each order and second with a customer message that no courier answered in time.

    Event time is bucketed into slots the length of the reply timeout. A message is answered if the last reply in
    its slot is not earlier than it, or the first reply in the next slot is within the timeout. Replies therefore
    reduce to two timestamps per order and slot, allowing an equi-join with at most a few hundred rows per key.
    """

    _SLOT = ["order_id", "slot"]

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        within: int = REPLY_TIMEOUT_SECONDS,
        period_seconds: int = LIVE_PERIOD,
    ):
        super().__init__(spark, job_dir)
        pin_parameters(spark, self.folder, within=within, period_seconds=period_seconds)
        self.within = within
        self.period_seconds = period_seconds
        replies_schema = "order_id bigint, slot bigint, last_reply bigint, next_reply bigint, period bigint"
        self.replies = BatchTable(
            spark, f"{self.folder}/replies", replies_schema, ["period"]
        )
        alerts_schema = "order_id bigint, slot bigint, asked_at bigint, messages bigint, period bigint"
        self.alerts = KeyedTable(
            spark,
            f"{self.folder}/alerts",
            alerts_schema,
            [*self._SLOT, "asked_at"],
            ["period"],
        )

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        """Assign each message to its slot, and duplicate each reply into the previous slot."""
        message_slot = period_index(SENT, self.within)
        slots = F.when(
            is_from_courier(), F.array(message_slot, message_slot - 1)
        ).otherwise(F.array(message_slot))
        slotted_df = enhance(messages_df).select(
            "order_id",
            SENT,
            is_from_courier().alias("is_reply"),
            F.posexplode(slots).alias("slots_back", "slot"),
        )
        return slotted_df.withColumn(
            "period", period_index(F.col("slot") * self.within, self.period_seconds)
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        is_alert = F.col("asked_at").isNotNull()
        with computed_once(self._stored_in_slots(batch_df)) as stored_df:
            # Materialize the cache first, or the two concurrent writes below would each compute it.
            stored_df.count()
            # A retried micro-batch may find its replies already stored; duplicate replies do not affect the result.
            replies_df = self._reply_times(batch_df).unionByName(
                stored_df.filter(~is_alert), allowMissingColumns=True
            )
            changes_df = self._changed_alerts(
                batch_df, stored_df.filter(is_alert), replies_df
            )
            writes = [
                partial(
                    self.replies.append_and_merge, self._new_replies(batch_df), batch_id
                ),
                partial(
                    self.alerts.upsert,
                    changes_df,
                    batch_id,
                    delete_if=F.col("answered"),
                ),
            ]
            run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("slot", "period")

    def _stored_in_slots(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored alerts and replies for the batch's slots. Reply rows have a null ``asked_at``."""
        partitions = self.alerts.partitions_of(batch_df, self.replies)
        stored_df = self.alerts.read(partitions).unionByName(
            self.replies.read(partitions), allowMissingColumns=True
        )
        return affected_keys(batch_df, *self._SLOT).join(stored_df, self._SLOT)

    def _reply_times(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("is_reply").select(
            *self._SLOT,
            "period",
            F.when(F.col("slots_back") == 0, F.col(SENT)).alias("last_reply"),
            F.when(F.col("slots_back") == 1, F.col(SENT)).alias("next_reply"),
        )

    def _new_replies(self, batch_df: DataFrame) -> DataFrame:
        replies_by_slot = self._reply_times(batch_df).groupBy(*self._SLOT, "period")
        return replies_by_slot.agg(
            F.max("last_reply").alias("last_reply"),
            F.min("next_reply").alias("next_reply"),
        )

    def _changed_alerts(
        self, batch_df: DataFrame, open_alerts_df: DataFrame, replies_df: DataFrame
    ) -> DataFrame:
        """Return the alerts the batch creates or updates, plus those it resolves, flagged as ``answered``."""
        slot_replies_df = replies_df.groupBy(*self._SLOT).agg(
            F.max("last_reply").alias("last_reply"),
            F.min("next_reply").alias("next_reply"),
        )
        asked_at = F.col("asked_at")
        is_answered = (F.col("last_reply") >= asked_at) | (
            F.col("next_reply") <= asked_at + self.within
        )
        is_changed = F.when(F.col("answered"), F.col("standing").isNotNull()).otherwise(
            F.col("arrived") > 0
        )
        return (
            batch_df.filter(~F.col("is_reply"))
            .select(*self._SLOT, F.col(SENT).alias("asked_at"), "period")
            .unionByName(open_alerts_df, allowMissingColumns=True)
            .groupBy(*self._SLOT, "asked_at", "period")
            .agg(
                F.max("messages").alias("standing"),
                F.count_if(F.col("messages").isNull()).alias("arrived"),
            )
            .join(slot_replies_df, self._SLOT, "left")
            .withColumn("answered", F.coalesce(is_answered, F.lit(False)))
            .withColumn("messages", F.coalesce("standing", F.lit(0)) + F.col("arrived"))
            .filter(is_changed)
        )


class CourierSessions(MergingJob):
    """Maintains each courier's sessions. A late message extends or merges adjacent sessions, replacing their rows.

    Sessions are partitioned by period. The few that cross a period boundary share a partition
    that every micro-batch reads, so sessions of any length are found.
    """

    _KEY = ["from_id", "started_at", "ended_at"]
    _ACROSS_PERIODS = -(2**62)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        gap: int = SESSION_GAP,
        period_seconds: int = LIVE_PERIOD,
    ):
        super().__init__(spark, job_dir)
        pin_parameters(spark, self.folder, gap=gap, period_seconds=period_seconds)
        self.gap = gap
        self.period_seconds = period_seconds
        schema = "from_id bigint, started_at bigint, ended_at bigint, messages bigint, period bigint"
        self.sessions = KeyedTable(
            spark, f"{self.folder}/sessions", schema, self._KEY, ["period"]
        )

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        """Convert each courier message to a single-message session."""
        return enhance(messages_df.filter(is_from_courier())).select(
            "from_id",
            F.col(SENT).alias("started_at"),
            F.col(SENT).alias("ended_at"),
            F.lit(1).alias("messages"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        period_bounds = [
            period_index(F.col("started_at") + offset, self.period_seconds)
            for offset in (-self.gap, self.gap)
        ]
        periods = F.explode(
            F.array_append(F.sequence(*period_bounds), self._ACROSS_PERIODS)
        ).alias("period")
        stored_df = self.sessions.read(
            self.sessions.partitions_of(batch_df.select(periods))
        ).drop("period")
        stored_df = stored_df.join(
            affected_keys(batch_df, "from_id"), "from_id", "left_semi"
        )
        changes_df = (
            merge_spans(batch_df.unionByName(stored_df), "from_id", self.gap)
            .join(stored_df.withColumnRenamed("messages", "stored"), self._KEY, "full")
            .filter(~F.col("messages").eqNullSafe(F.col("stored")))
            .withColumn("period", self._period())
        )
        self.sessions.upsert(changes_df, batch_id, delete_if=F.col("messages").isNull())

    def read(self) -> DataFrame:
        return self.sessions.read().drop("period")

    def _period(self) -> Column:
        start = period_index("started_at", self.period_seconds)
        end = period_index("ended_at", self.period_seconds)
        return F.when(start == end, start).otherwise(self._ACROSS_PERIODS)


def stream_unanswered_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Replay the messages and return alerts for customer messages with no courier reply within five minutes.

    Only event time is used, so a reply sent within the timeout resolves its alert however late it arrives.
    """
    job = UnansweredAlerts(
        spark, job_folder(spark, "alerts", output_dir), period_seconds=BACKFILL_PERIOD
    )
    replay(job, [read_chat_messages(spark, data_dir)], BY_RUN_DATE, batch_rows)
    return job.read()


def stream_courier_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Replay the messages and sessionize them per courier, across all of the courier's orders.

    A session ends after more than 30 minutes of inactivity. Sessions that are still open are included.
    """
    job = CourierSessions(
        spark,
        job_folder(spark, "courier-sessions", output_dir),
        period_seconds=BACKFILL_PERIOD,
    )
    replay(job, [read_chat_messages(spark, data_dir)], BY_RUN_DATE, batch_rows)
    return job.read()


UNANSWERED_SQL = f"""
WITH {VALID_CTE}
SELECT order_id, sent AS asked_at, count(*) AS messages
FROM valid asked
WHERE NOT by_courier AND NOT EXISTS (
    FROM valid WHERE order_id = asked.order_id AND by_courier
                 AND sent BETWEEN asked.sent AND asked.sent + {REPLY_TIMEOUT_SECONDS}
)
GROUP BY ALL
"""

COURIER_SESSIONS_SQL = f"""
WITH {VALID_CTE}, {session_cte("(FROM valid WHERE by_courier)", "from_id")}
SELECT from_id, min(sent) AS started_at, max(sent) AS ended_at, count(*) AS messages
FROM in_sessions GROUP BY from_id, session_number
"""
