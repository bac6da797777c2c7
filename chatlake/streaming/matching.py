"""Join streams of chat-opening messages and orders, where either side may arrive in an earlier batch."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT, is_chat_starter
from chatlake.operators.enhance import enhance
from chatlake.plain_sql import VALID_CTE
from chatlake.scaling.skew import repeat_rows, salted_join
from chatlake.sources.tables import read_chat_messages, read_orders
from chatlake.storage.tables import BatchTable, KeyedTable
from chatlake.storage.workspace import job_folder
from chatlake.streaming.job import MergingJob, affected_keys
from chatlake.streaming.replay import BATCH_ROWS, BY_RUN_DATE, replay

MATCH_WINDOW_DAYS = 31

_RESULT_SCHEMA = f"order_id bigint, {SENT} bigint, message_run_date date, order_run_date date, city_code string"
_OPENING_COLUMNS = ["order_id", SENT, "message_run_date"]
_ORDER_COLUMNS = ["order_id", "order_run_date", "city_code"]
_UNION_COLUMNS = [*_OPENING_COLUMNS, *_ORDER_COLUMNS[1:]]


class OrderMatcher(MergingJob):
    """Left joins chat openings to orders within a run date window. Each stream must be in run date order.

    Rows are buffered in a state table, partitioned by side and run date, until the other stream passes their join
    window. A micro-batch rewrites only the state rows for its own orders, and expired partitions are dropped whole.
    Spark's stream-stream join would send all rows of a hot key to one task and could not emit the final
    unmatched openings. Here duplicate rows are collapsed into counts, and hot keys are salted.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, within_days: int = MATCH_WINDOW_DAYS
    ):
        super().__init__(spark, job_dir)
        self.within_days = within_days
        self.matches = BatchTable(spark, f"{self.folder}/matches", _RESULT_SCHEMA)
        self.given_up = BatchTable(spark, f"{self.folder}/unmatched", _RESULT_SCHEMA)
        state_schema = f"{_RESULT_SCHEMA}, copies bigint, matched boolean, is_order int, run_date date"
        self.waiting = KeyedTable(
            spark,
            f"{self.folder}/waiting",
            state_schema,
            _UNION_COLUMNS,
            ["is_order", "run_date"],
        )

    def prepare(self, messages_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        """Union both streams. Each row populates only the run date column for its own side."""
        openings_df = enhance(messages_df.filter(is_chat_starter())).withColumnRenamed(
            "run_date", "message_run_date"
        )
        records_df = orders_df.filter(F.col("order_id").isNotNull()).withColumnRenamed(
            "run_date", "order_run_date"
        )
        return openings_df.select(*_OPENING_COLUMNS).unionByName(
            records_df.select(*_ORDER_COLUMNS), allowMissingColumns=True
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.waiting.has(batch_id):
            self._take_in(batch_df, batch_id)
        self._expire(batch_id)

    def read(self) -> DataFrame:
        """Return all matches so far and all unmatched openings, including those that may still match."""
        pending_df = self._unmatched(self._waiting_runs(is_order=0))
        return (
            self.matches.read()
            .unionByName(self.given_up.read())
            .unionByName(pending_df)
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            batch_df.unionByName(
                self.waiting.lookup(affected_keys(batch_df, "order_id")),
                allowMissingColumns=True,
            )
            .groupBy(*_UNION_COLUMNS)
            .agg(
                F.sum(F.coalesce("copies", F.lit(1))).alias("copies"),
                F.coalesce(F.sum("copies"), F.lit(0)).alias("earlier"),
                F.max("matched").alias("matched"),
            )
            .persist()
        )
        is_order = F.col("order_run_date").isNotNull().cast("int")
        partition_columns = {
            "is_order": is_order,
            "run_date": F.coalesce("order_run_date", "message_run_date"),
        }
        try:
            matches_df, state_df = self._match(candidates_df)
            self.matches.append_and_merge(repeat_rows(matches_df, "copies"), batch_id)
            self.waiting.upsert(state_df.withColumns(partition_columns), batch_id)
        finally:
            candidates_df.unpersist()

    def _match(self, candidates_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return new matches with their ``copies`` count, and the candidates with ``matched`` updated for openings."""
        openings_df = candidates_df.filter(F.col("message_run_date").isNotNull()).drop(
            *_ORDER_COLUMNS[1:]
        )
        orders_df = candidates_df.filter(F.col("order_run_date").isNotNull())
        counts_df = orders_df.select(
            *_ORDER_COLUMNS,
            F.col("copies").alias("records"),
            F.col("earlier").alias("earlier_records"),
        )
        pairs_df = salted_join(openings_df, counts_df, ["order_id"], "left")
        is_in_window = (
            F.abs(F.datediff("order_run_date", "message_run_date")) <= self.within_days
        )

        # Pairs whose rows were both in the state table before this batch have already been emitted.
        new_pair_count = F.col("copies") * F.col("records") - F.col("earlier") * F.col(
            "earlier_records"
        )
        matches_df = pairs_df.filter(is_in_window & (new_pair_count > 0)).select(
            *_UNION_COLUMNS, new_pair_count.alias("copies")
        )
        is_matched = F.max(F.greatest("matched", is_in_window, F.lit(False))).alias(
            "matched"
        )
        return matches_df, orders_df.unionByName(
            pairs_df.groupBy(*_OPENING_COLUMNS, "copies").agg(is_matched),
            allowMissingColumns=True,
        )

    def _expire(self, batch_id: int) -> None:
        def find_expired_partitions(
            runs: dict[str, date], other_runs: dict[str, date]
        ) -> list[str]:
            watermark = max(other_runs.values(), default=date.min)
            return [
                partition
                for partition, run_date in runs.items()
                if (watermark - run_date).days > self.within_days
            ]

        opening_runs = self._waiting_runs(is_order=0)
        order_runs = self._waiting_runs(is_order=1)
        if expired_partitions := find_expired_partitions(opening_runs, order_runs):
            self.given_up.append_and_merge(
                self._unmatched(expired_partitions), batch_id
            )
        self.waiting.versions.forget(
            expired_partitions + find_expired_partitions(order_runs, opening_runs)
        )

    def _waiting_runs(self, is_order: int) -> dict[str, date]:
        prefix = f"is_order={is_order}/run_date="
        partitions = [
            name
            for name in self.waiting.versions.partitions()
            if name.startswith(prefix)
        ]
        return {
            name: date.fromisoformat(name.removeprefix(prefix)) for name in partitions
        }

    def _unmatched(self, partitions: Collection[str]) -> DataFrame:
        return repeat_rows(
            self.waiting.read(partitions)
            .filter(~F.col("matched"))
            .select(*_UNION_COLUMNS, "copies"),
            "copies",
        )


def stream_match_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Replay chat openings and orders as two streams, joining those whose run dates are at most 31 days apart.

    Returns one row per matched pair, and one with null order columns for each unmatched opening.
    """
    job = OrderMatcher(spark, job_folder(spark, "order-matches", output_dir))
    replay(
        job,
        [read_chat_messages(spark, data_dir), read_orders(spark, data_dir)],
        BY_RUN_DATE,
        batch_rows,
    )
    return job.read()


ORDER_MATCHES_SQL = f"""
WITH {VALID_CTE}
SELECT m.order_id, sent AS message_sent_timestamp, m.run_date AS message_run_date,
       o.run_date AS order_run_date, city_code
FROM valid m
LEFT JOIN delivery_orders o ON o.order_id = m.order_id AND abs(o.run_date - m.run_date) <= {MATCH_WINDOW_DAYS}
WHERE chat_started_by_message
"""
