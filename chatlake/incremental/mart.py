"""A cumulative conversation mart, updated incrementally from batches of messages and orders."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.messages import (
    CUSTOMER_APPS,
    SENT,
    is_from_courier,
    is_from_customer_app,
    is_chat_starter,
)
from chatlake.operators.enhance import enhance, read_valid_messages
from chatlake.operators.features import DELAY_COLUMN, STARTED_AT_COLUMN
from chatlake.operators.mart import (
    MART_COLUMNS,
    opened_conversations,
    summarize_conversations,
)
from chatlake.operators.orders import conversation_key, order_cities
from chatlake.plain_sql import VALID_CTE
from chatlake.scaling.skew import broadcast_if_small
from chatlake.sources.tables import read_chat_messages, read_orders, run_dates
from chatlake.storage.journal import pin_parameters
from chatlake.storage.ranges import OrderRangeTable
from chatlake.storage.tables import Batch
from chatlake.storage.workspace import Scratch, job_folder, materialize

_STATE_SCHEMA = f"""
    order_id bigint, has_order boolean, city_code string,
    first_courier_message bigint, first_customer_message bigint,
    num_messages_courier bigint, num_messages_customer bigint,
    {STARTED_AT_COLUMN} bigint, first_from_id bigint, {DELAY_COLUMN} bigint, last_message_time bigint,
    starter struct<sent: bigint, side: string>, ending struct<recency: bigint, no_stage: boolean, stage: string>
"""


class MartStore:
    """Persistent mart state: one fixed-size row per order, from which the mart row is projected.

    Merging two state rows of an order is equivalent to aggregating all their messages, so a batch
    never rereads earlier messages and writes only the affected orders. Orders still missing a chat-starter
    message or an order record are also stored, and appear in the mart once the missing data arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        customer_apps: Sequence[str] = CUSTOMER_APPS,
    ):
        self.path = path
        self.table = OrderRangeTable(spark, path, _STATE_SCHEMA)
        self.customer_apps = customer_apps
        self._merged = _merge_state_columns()

    def read(self) -> DataFrame:
        """Read the mart as of the last committed batch."""
        return (
            opened_conversations(self.table.read())
            .filter("has_order")
            .select(*MART_COLUMNS)
        )

    def apply_run(
        self, raw_messages: DataFrame, orders: DataFrame, run_date: date
    ) -> None:
        """Merge one monthly run's messages and order records into the mart. Reapplying a run is a no-op."""
        self.apply_runs(raw_messages, orders, [run_date])

    def apply_runs(
        self, raw_messages: DataFrame, orders: DataFrame, dates: Iterable[date]
    ) -> None:
        """Apply pending runs, oldest first. They are aggregated in a single pass and committed individually."""
        pending_dates = sorted(
            run_date for run_date in dates if not self.table.has(run_date)
        )
        if not pending_dates:
            return
        is_pending = F.col("run_date").isin(pending_dates)
        summaries = summarize_conversations(
            enhance(raw_messages.filter(is_pending)), self.customer_apps, per_run=True
        )
        cities = order_cities(orders.filter(is_pending), per_run=True).withColumn(
            "has_order", F.lit(True)
        )
        states = materialize(
            summaries.join(cities, conversation_key(per_run=True), "full"),
            "runs",
            ["run_date"],
        )
        scratch = Scratch(states.sparkSession)
        update_keys = scratch.keep(self._returning(states), "returning")
        for run_date in pending_dates:
            incoming = states.filter(F.col("run_date") == run_date)
            # Most orders are new and are inserted directly. Stored rows for existing orders are filtered
            # map-side, which avoids reshuffling the history for every run.
            existing_ids = broadcast_if_small(
                update_keys.filter(F.col("run_date") == run_date).select("order_id")
            )
            updates = self._with_stored(
                incoming.join(existing_ids, "order_id", "left_semi"), existing_ids
            )
            inserts = incoming.join(existing_ids, "order_id", "left_anti").select(
                *updates.columns
            )
            self._commit(updates.union(inserts), run_date)
        scratch.release_all()

    def apply_batch(
        self, messages: DataFrame, orders: DataFrame, order_ids: DataFrame, batch: Batch
    ) -> None:
        """Merge enhanced messages and order records into the mart, given their distinct ``order_ids``."""
        cities = order_cities(orders).withColumn("has_order", F.lit(True))
        self._commit(
            self._with_stored(
                summarize_conversations(messages, self.customer_apps), order_ids, cities
            ),
            batch,
        )

    def _returning(self, states: DataFrame) -> DataFrame:
        """Return ``order_id`` and ``run_date`` of states whose order is already stored or appears in an earlier run."""
        stored_ids = self.table.ids_around(states.select("order_id"))
        occurrences = states.select("order_id", "run_date").unionByName(
            stored_ids, allowMissingColumns=True
        )
        row_number = F.row_number().over(
            Window.partitionBy("order_id").orderBy(F.asc_nulls_first("run_date"))
        )
        return (
            occurrences.withColumn("visit", row_number)
            .filter("visit > 1 AND run_date IS NOT NULL")
            .drop("visit")
        )

    def _with_stored(
        self, incoming: DataFrame, order_ids: DataFrame, cities: DataFrame | None = None
    ) -> DataFrame:
        """Merge stored states with ``incoming``: either full states, or summaries with ``cities`` passed separately."""
        new = incoming.alias("new")
        old = self.table.lookup(order_ids).alias("old")
        if cities is None:
            joined = new.join(old, "order_id", "left")
        elif self.table.versions.folders():
            # The output of a full outer join is reshuffled for the next join, so join the wide summaries last.
            joined = new.join(
                cities.alias("new").join(old, "order_id", "full"), "order_id", "full"
            )
        else:
            # The table is still empty. Joining it last adds no shuffle.
            joined = new.join(cities.alias("new"), "order_id", "full").join(
                old, "order_id", "left"
            )
        return joined.select("order_id", *self._merged)

    def _commit(self, states: DataFrame, batch: Batch) -> None:
        pin_parameters(
            states.sparkSession, self.path, customer_apps=sorted(self.customer_apps)
        )
        self.table.upsert(states, batch)


def _merge_state_columns() -> list[Column]:
    """Build the column expressions that merge an order's ``old`` and ``new`` state. Any input value may be null."""

    def old_and_new(name: str) -> list[Column]:
        return [F.col(f"old.{name}"), F.col(f"new.{name}")]

    def null_safe_add(old: Column, new: Column) -> Column:
        return F.coalesce(old + new, old, new)

    (old_start, new_start), (old_sender, new_sender) = old_and_new(
        STARTED_AT_COLUMN
    ), old_and_new("first_from_id")
    started_at = F.least(old_start, new_start)
    first_sender = F.least(
        F.when(old_start == started_at, old_sender),
        F.when(new_start == started_at, new_sender),
    )
    # A state opened by the overall first sender contributes its first reply; otherwise its first message is a reply.
    reply_times = [
        F.when(sender == first_sender, start + delay).otherwise(start)
        for start, sender, delay in zip(
            old_and_new(STARTED_AT_COLUMN),
            old_and_new("first_from_id"),
            old_and_new(DELAY_COLUMN),
        )
    ]
    merge_rules = {
        F.least: [
            "city_code",
            "first_courier_message",
            "first_customer_message",
            "starter",
            "ending",
        ],
        F.greatest: ["has_order", "last_message_time"],
        null_safe_add: ["num_messages_courier", "num_messages_customer"],
    }
    return [
        started_at.alias(STARTED_AT_COLUMN),
        first_sender.alias("first_from_id"),
        (F.least(*reply_times) - started_at).alias(DELAY_COLUMN),
        *[
            merge_fn(*old_and_new(name)).alias(name)
            for merge_fn, names in merge_rules.items()
            for name in names
        ],
    ]


def compute_mart_changes(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each run's inserts and updates to the cumulative mart, for all runs in a single pass.

    Both inputs are pre-aggregated to one row per order and run, so window size is bounded by the number of runs.
    """
    message_facts = messages.select(
        "order_id",
        "run_date",
        is_chat_starter().alias("has_starter"),
        is_from_courier().cast("bigint").alias("num_messages_courier"),
        is_from_customer_app()
        .eqNullSafe(True)
        .cast("bigint")
        .alias("num_messages_customer"),
        F.col(SENT).alias(STARTED_AT_COLUMN),
        F.col(SENT).alias("last_message_time"),
    )
    order_facts = order_cities(orders, per_run=True).withColumn(
        "has_order", F.lit(True)
    )
    output_aggs = {
        "city_code": F.min,
        "num_messages_courier": F.sum,
        "num_messages_customer": F.sum,
        STARTED_AT_COLUMN: F.min,
        "last_message_time": F.max,
    }
    all_aggs = output_aggs | {"has_starter": F.max, "has_order": F.max}
    run_summaries = message_facts.groupBy("order_id", "run_date").agg(
        *[
            agg_fn(name).alias(name)
            for name, agg_fn in all_aggs.items()
            if name in message_facts.columns
        ]
    )

    history_window = Window.partitionBy("order_id").orderBy("run_date")
    state = F.struct(*output_aggs)
    # An order's message row and order row in one run are window peers with the same state, so at most one is emitted.
    return (
        run_summaries.unionByName(order_facts, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(history_window)
                for name, agg_fn in all_aggs.items()
            }
        )
        .filter(F.col("has_starter") & F.col("has_order"))
        .withColumn("before", F.lag(state).over(history_window))
        .filter(~state.eqNullSafe(F.col("before")))
        .withColumn(
            "change_type",
            F.when(F.col("before").isNull(), "insert").otherwise("update"),
        )
        .select("run_date", "order_id", "change_type", *output_aggs)
    )


def incremental_mart_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all unprocessed monthly batches into the stored mart, oldest first.

    The result matches a full rebuild, but each batch writes only the affected orders.
    """
    messages = read_chat_messages(spark, data_dir)
    orders = read_orders(spark, data_dir)
    store = MartStore(
        spark, f"{job_folder(spark, 'incremental', output_dir)}/cumulative_mart"
    )
    store.apply_runs(messages, orders, run_dates(messages, orders))
    return store.read()


def mart_changes_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the change log of the cumulative mart for downstream replicas.

    Each order has one ``insert``, in the run that first publishes it, and an ``update`` in each run that changes its
    city, message counts or time span.
    """
    return compute_mart_changes(
        read_valid_messages(spark, data_dir), read_orders(spark, data_dir)
    )


MART_CHANGES_SQL = f"""
WITH {VALID_CTE},
touches AS (SELECT order_id, run_date FROM valid UNION SELECT order_id, run_date FROM delivery_orders),
cities_so_far AS (
    SELECT t.run_date, t.order_id, min(nullif(city_code, '')) AS city_code
    FROM touches t JOIN delivery_orders o ON o.order_id = t.order_id AND o.run_date <= t.run_date
    GROUP BY ALL
),
states AS (
    SELECT c.*, count(*) FILTER (by_courier) AS num_messages_courier,
           count(*) FILTER (sender_app_type = 'Customer iOS') AS num_messages_customer,
           min(sent) AS conversation_started_at, max(sent) AS last_message_time
    FROM cities_so_far c JOIN valid m ON m.order_id = c.order_id AND m.run_date <= c.run_date
    GROUP BY ALL HAVING bool_or(chat_started_by_message)
),
compared AS (
    SELECT *, lag(state) OVER (PARTITION BY order_id ORDER BY run_date) AS state_before
    FROM (SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (run_date))))::TEXT AS state FROM states)
)
SELECT run_date, order_id, if(state_before IS NULL, 'insert', 'update') AS change_type,
       * EXCLUDE (run_date, order_id, state, state_before)
FROM compared WHERE state IS DISTINCT FROM state_before
"""
