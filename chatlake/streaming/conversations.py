"""Streaming aggregates by conversation and by city, from raw messages and orders that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT, is_from_courier, is_from_customer_app
from chatlake.functions.times import HOUR, period_index
from chatlake.incremental.mart import MartStore
from chatlake.operators.enhance import enhance
from chatlake.operators.orders import order_cities
from chatlake.plain_sql import ORDER_CITY_CTE, VALID_CTE
from chatlake.session import run_concurrently
from chatlake.sources.tables import read_chat_messages, read_orders
from chatlake.storage.journal import pin_parameters
from chatlake.storage.ranges import OrderRangeTable
from chatlake.storage.tables import KeyedTable
from chatlake.storage.workspace import job_folder
from chatlake.streaming.job import (
    BACKFILL_PERIOD,
    LIVE_PERIOD,
    MergingJob,
    add_counts,
    computed_once,
    affected_keys,
)
from chatlake.streaming.replay import BATCH_ROWS, BY_RUN_DATE, replay


class LiveMart(MergingJob):
    """Upserts the conversations affected by each micro-batch into a persisted mart."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.store = MartStore(spark, f"{self.folder}/mart")

    def prepare(self, messages: DataFrame, orders: DataFrame) -> DataFrame:
        return _union_streams(
            messages,
            orders,
            "from_id",
            "sender_app_type",
            "chat_started_by_message",
            "order_stage",
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.apply_batch(
            *_split_messages_and_orders(batch_df),
            affected_keys(batch_df, "order_id"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.store.read()


class CityHourlyCounts(MergingJob):
    """Incrementally updates message counts per city and hour, with no cutoff for late data.

    Per-order counts are also stored so they can be reassigned when an order's city arrives late or changes.
    """

    _COUNTS = ["messages", "num_messages_courier", "num_messages_customer"]

    def __init__(
        self, spark: SparkSession, output_dir: str, period_seconds: int = LIVE_PERIOD
    ):
        super().__init__(spark, output_dir)
        pin_parameters(spark, self.folder, period_seconds=period_seconds)
        self.period_seconds = period_seconds
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ["hour_start", *self._COUNTS]
        )
        city_ddl = f"city_code string, {counts_ddl}, period bigint"
        order_ddl = f"order_id bigint, {counts_ddl}"
        self.counts = KeyedTable(
            spark,
            f"{self.folder}/counts",
            city_ddl,
            ["city_code", "hour_start"],
            ["period"],
        )
        self.order_hours = OrderRangeTable(
            spark, f"{self.folder}/order_hours", order_ddl, ["order_id", "hour_start"]
        )
        self.cities = OrderRangeTable(
            spark, f"{self.folder}/cities", "order_id bigint, city_code string"
        )

    def prepare(self, messages: DataFrame, orders: DataFrame) -> DataFrame:
        return _union_streams(messages, orders, "sender_app_type")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        messages, orders = _split_messages_and_orders(batch_df)
        city_changed = ~F.col("city_code").eqNullSafe(F.col("old_city"))
        with (
            computed_once(affected_keys(batch_df, "order_id")) as affected_keys_df,
            computed_once(self._cities_of(orders, affected_keys_df)) as cities_df,
        ):
            hourly_df = self._hours_of(messages, affected_keys_df).join(
                cities_df, "order_id", "left"
            )
            with computed_once(
                hourly_df.filter(F.col("has_grown") | city_changed)
            ) as changed_df:
                # Update the counts first: their deltas depend on the pre-batch state of the other two tables.
                add_counts(
                    self.counts, self._count_changes(changed_df), self._COUNTS, batch_id
                )
                upserts = [
                    partial(
                        self.order_hours.upsert,
                        changed_df.filter("has_grown"),
                        batch_id,
                    ),
                    partial(
                        self.cities.upsert, cities_df.filter(city_changed), batch_id
                    ),
                ]
                run_concurrently(self.spark, upserts)

    def read(self) -> DataFrame:
        return self.counts.read().drop("period")

    def _cities_of(self, orders: DataFrame, affected_keys_df: DataFrame) -> DataFrame:
        """Return each affected order's city before (``old_city``) and after (``city_code``) the batch."""
        stored_df = self.cities.lookup(affected_keys_df).toDF("order_id", "old_city")
        cities_df = order_cities(orders).join(stored_df, "order_id", "full")
        return cities_df.withColumn("city_code", F.least("old_city", "city_code"))

    def _hours_of(self, messages: DataFrame, affected_keys_df: DataFrame) -> DataFrame:
        """Return updated hourly counts for the affected orders, with any previous counts in ``old_*`` columns."""
        batch_counts_df = messages.groupBy(
            "order_id", (period_index(SENT, HOUR) * HOUR).alias("hour_start")
        ).agg(
            F.count("*").alias("messages"),
            F.count_if(is_from_courier()).alias("num_messages_courier"),
            F.count_if(is_from_customer_app()).alias("num_messages_customer"),
        )
        stored_df = self.order_hours.lookup(affected_keys_df).withColumnsRenamed(
            {name: f"old_{name}" for name in self._COUNTS}
        )
        totals = {
            name: F.zeroifnull(name) + F.zeroifnull(f"old_{name}")
            for name in self._COUNTS
        }
        hourly_df = batch_counts_df.join(stored_df, ["order_id", "hour_start"], "full")
        return hourly_df.withColumn(
            "has_grown", F.col("messages").isNotNull()
        ).withColumns(totals)

    def _count_changes(self, hourly_df: DataFrame) -> DataFrame:
        """Return deltas that add updated counts to each order's city and retract previous counts from its old city."""
        additions = ["city_code", *self._COUNTS]
        retractions = ["old_city", *[-F.col(f"old_{name}") for name in self._COUNTS]]
        return (
            hourly_df.select(
                "hour_start",
                F.stack(F.lit(2), *additions, *retractions).alias(*additions),
            )
            .filter(F.col("messages").isNotNull())
            .withColumn("period", period_index("hour_start", self.period_seconds))
        )


def _union_streams(
    messages: DataFrame, orders: DataFrame, *message_columns: str
) -> DataFrame:
    cities_df = orders.filter(F.col("order_id").isNotNull()).select(
        "order_id", "city_code"
    )
    return (
        enhance(messages)
        .select("order_id", SENT, *message_columns)
        .unionByName(cities_df, allowMissingColumns=True)
    )


def _split_messages_and_orders(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return batch_df.filter(F.col(SENT).isNotNull()), batch_df.filter(
        F.col(SENT).isNull()
    )


def stream_conversation_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Replay messages into the streaming mart. The final result matches the batch-built mart."""
    job = LiveMart(spark, job_folder(spark, "live-mart", output_dir))
    replay(
        job,
        [read_chat_messages(spark, data_dir), read_orders(spark, data_dir)],
        BY_RUN_DATE,
        batch_rows,
    )
    return job.read()


def stream_city_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Replay messages into streaming counts per city and hour. Late messages update their event-time hour.

    ``hour_start`` is the start of the UTC hour in epoch seconds.
    """
    job_dir = job_folder(spark, "hourly-counts", output_dir)
    job = CityHourlyCounts(spark, job_dir, BACKFILL_PERIOD)
    replay(
        job,
        [read_chat_messages(spark, data_dir), read_orders(spark, data_dir)],
        BY_RUN_DATE,
        batch_rows,
    )
    return job.read()


CITY_HOURLY_COUNTS_SQL = f"""
WITH {VALID_CTE}, {ORDER_CITY_CTE}
SELECT city_code, floor(sent / 3600)::BIGINT * 3600 AS hour_start, count(*) AS messages,
       count(*) FILTER (by_courier) AS num_messages_courier,
       count(*) FILTER (sender_app_type = 'Customer iOS') AS num_messages_customer
FROM valid LEFT JOIN order_city USING (order_id) GROUP BY ALL
"""
