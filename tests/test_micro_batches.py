"""Tests for micro-batch read counts and edge-case handling, using synthetic chats and orders."""

import re
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chatlake.functions.times import DAY, HOUR
from chatlake.incremental.mart import MartStore
from chatlake.operators.enhance import enhance
from chatlake.sources.tables import read_table_stream
from chatlake.streaming import couriers
from chatlake.streaming.conversations import CityHourlyCounts, LiveMart
from chatlake.streaming.job import affected_keys
from tests.made_up import (
    COURIER,
    CUSTOMER,
    NOON,
    append_table_file,
    make_df,
    make_message,
    order,
)
from tests.support import physical_plan, sorted_rows, stopping

# Intentionally invalid: null order ID, null sender, null timestamp, and a nonexistent date.
INVALID_MESSAGES = [
    make_message(None, CUSTOMER),
    make_message(1, None),
    make_message(1, COURIER, message_sent_time=None),
    make_message(1, COURIER, message_sent_time="2024-02-30T12:00:00Z"),
]


@pytest.fixture
def take_in(spark, tmp_path):
    """Return a helper that appends rows to each of a job's input streams and processes them as one micro-batch."""

    def run_micro_batch(job, *stream_rows):
        rows_by_table = dict(zip(["chat_messages", "delivery_orders"], stream_rows))
        for table, rows in rows_by_table.items():
            append_table_file(tmp_path / "live", table, rows)
        job.start(
            *[
                read_table_stream(spark, str(tmp_path / "live"), table)
                for table in rows_by_table
            ]
        ).awaitTermination()

    return run_micro_batch


@pytest.fixture
def rows_computed(spark, monkeypatch):
    """Return a helper that patches a function or method to count row evaluations in the DataFrames it returns."""

    def attach_row_counter(target, attr_name):
        row_count = spark.sparkContext.accumulator(0)
        original_func = getattr(target, attr_name)
        count_udf = F.udf(
            lambda: row_count.add(1) or True, "boolean"
        ).asNondeterministic()
        monkeypatch.setattr(
            target, attr_name, lambda *args: original_func(*args).filter(count_udf())
        )
        return row_count

    return attach_row_counter


def get_cached_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_hourly_counts_read_each_stored_order_once(
    spark, tmp_path, take_in, rows_computed
):
    job = CityHourlyCounts(spark, str(tmp_path / "state"))
    take_in(
        job,
        [make_message(1, CUSTOMER), make_message(2, CUSTOMER)],
        [order(1, "BBB"), order(2, "BBB"), order(3)],
    )
    hour_rows_read = rows_computed(job.order_hours.versions, "read")
    city_rows_read = rows_computed(job.cities.versions, "read")
    take_in(job, [make_message(1, COURIER, 5)], [order(2, "AAA")])
    assert (hour_rows_read.value, city_rows_read.value) == (2, 3)
    assert sorted_rows(job.read()) == [("AAA", NOON, 1, 0, 1), ("BBB", NOON, 2, 1, 1)]


def test_hourly_counts_handle_nulls_duplicates_and_missing_rows(
    spark, tmp_path, take_in, cluster_like
):
    job = CityHourlyCounts(spark, str(tmp_path / "state"))
    messages = [
        make_message(1, CUSTOMER),
        make_message(1, COURIER, HOUR),
        make_message(2, CUSTOMER, sender_app_type=None),
    ]
    take_in(
        job,
        2 * messages + INVALID_MESSAGES + [make_message(3, CUSTOMER)],
        [order(None), order(1, ""), order(2, None), order(3)],
    )
    take_in(job, [], [])
    orders_without_chats = [order(order_id) for order_id in range(10, 30)]
    orders = [
        order(1, "CCC"),
        order(1, "BBB"),
        order(1, "BBB"),
        order(2, ""),
        order(3, None),
        *orders_without_chats,
    ]
    take_in(job, [make_message(1, COURIER, 5), make_message(3, COURIER, HOUR)], orders)
    assert sorted_rows(job.read()) == [
        ("AAA", NOON, 1, 0, 1),
        ("AAA", NOON + HOUR, 1, 1, 0),
        ("BBB", NOON, 3, 1, 2),
        ("BBB", NOON + HOUR, 2, 2, 0),
        (None, NOON, 2, 0, 0),
    ]
    upserted_df = (
        job.order_hours.versions.read()
        .filter("_version > 1")
        .select("order_id", "hour_start", "messages")
    )
    assert sorted_rows(upserted_df) == [(1, NOON, 3), (3, NOON + HOUR, 1)]
    assert (
        job.counts.versions.read()
        .filter(f"city_code = 'AAA' AND hour_start = {NOON}")
        .count()
        == 1
    )


@pytest.mark.parametrize("commits", [1, 2])
def test_hourly_counts_are_reassigned_exactly_once_after_partial_commit(
    spark, tmp_path, take_in, commits
):
    job = CityHourlyCounts(spark, str(tmp_path / "state"))
    initial_rdd_ids = get_cached_rdd_ids(spark)
    take_in(job, [make_message(1, CUSTOMER)], [order(1, "CCC")])
    with stopping(commits), pytest.raises(StreamingQueryException, match="Stopped"):
        take_in(job, [make_message(1, COURIER, 5)], [order(1, "BBB")])
    take_in(job, [], [order(1, "AAA")])
    assert sorted_rows(job.read()) == [("AAA", NOON, 2, 1, 1)]
    assert get_cached_rdd_ids(spark) <= initial_rdd_ids


def test_alerts_handle_nulls_duplicates_and_missing_rows(
    spark, tmp_path, take_in, cluster_like
):
    job = couriers.UnansweredAlerts(spark, str(tmp_path / "state"))
    customer_messages = 2 * [
        make_message(1, CUSTOMER, sender_app_type=None),
        make_message(2, CUSTOMER),
    ]
    # The stored state contains only alerts for the first day and only replies for the second.
    take_in(
        job,
        customer_messages + INVALID_MESSAGES + [make_message(3, COURIER, DAY + 300)],
    )
    take_in(job, [])
    courier_only_messages = [
        make_message(order_id, COURIER) for order_id in range(10, 30)
    ]
    late_messages = [
        make_message(2, COURIER),
        make_message(2, COURIER),
        make_message(3, CUSTOMER, DAY - 1),
        make_message(3, CUSTOMER, DAY),
    ]
    take_in(job, customer_messages + late_messages + courier_only_messages)
    assert sorted_rows(job.read()) == [(1, NOON, 4), (3, NOON + DAY - 1, 1)]


@pytest.mark.parametrize("keys, is_broadcast", [(0, True), (5, True), (50, False)])
def test_affected_keys_decides_broadcast_without_evaluating_distinct(
    spark, rows_computed, cluster_like, keys, is_broadcast
):
    batch_df = spark.range(20 * keys).selectExpr("nullif(id div 20, 0) AS order_id")
    distinct_rows_computed = rows_computed(type(batch_df), "distinct")
    keys_df = affected_keys(batch_df, "order_id")
    assert distinct_rows_computed.value == 0
    assert (
        "Broadcast"
        in physical_plan(spark.range(9).toDF("order_id").join(keys_df, "order_id"))
    ) == is_broadcast
    assert keys_df.count() == keys


def test_mart_joins_new_summaries_without_reshuffling_them(
    spark, tmp_path, cluster_like
):
    store = MartStore(spark, str(tmp_path))
    messages_df = enhance(
        make_df(
            spark,
            "chat_messages",
            [make_message(1, CUSTOMER), make_message(2, COURIER)],
        )
    )
    orders_df = make_df(spark, "delivery_orders", [order(1), order(2)])
    with mock.patch.object(
        store.table, "upsert", wraps=store.table.upsert
    ) as upsert_spy:
        for batch_id in range(2):
            store.apply_batch(
                messages_df, orders_df, orders_df.select("order_id"), batch_id
            )
    first_shuffles, second_shuffles = [
        re.findall(r"\) Exchange\nInput (.*)", physical_plan(call.args[0]))
        for call in upsert_spy.mock_calls
    ]
    assert len(first_shuffles) == 3 < len(second_shuffles)
    # Both the stored state and the aggregated summary have this column, but only the stored state needs a shuffle.
    assert len(set(re.findall(r"first_from_id#\d+", " ".join(second_shuffles)))) == 1


def test_mart_handles_nulls_duplicates_and_missing_rows(
    spark, tmp_path, take_in, cluster_like
):
    job = LiveMart(spark, str(tmp_path / "state"))
    message_with_nulls = make_message(
        2, CUSTOMER, sender_app_type=None, order_stage=None
    )
    messages = [
        make_message(1, CUSTOMER),
        message_with_nulls,
        message_with_nulls,
        make_message(4, CUSTOMER),
        *INVALID_MESSAGES,
    ]
    take_in(job, messages, [order(None), order(1, "BBB"), order(3, None), order(4)])
    take_in(job, [], [])
    messages = [
        make_message(1, CUSTOMER),
        make_message(1, COURIER, 5),
        make_message(3, COURIER),
        make_message(5, CUSTOMER),
    ]
    take_in(
        job,
        messages,
        [
            order(1),
            order(1),
            order(2, ""),
            *[order(order_id) for order_id in range(10, 30)],
        ],
    )
    assert sorted(job.read().collect()) == [
        (1, "AAA", NOON + 5, NOON, 1, 2, "customer", NOON, 5, NOON + 5, "PICKING_UP"),
        (2, None, None, None, 0, 0, "customer", NOON, None, NOON, None),
        (3, None, NOON, None, 1, 0, "courier", NOON, None, NOON, "PICKING_UP"),
        (4, "AAA", None, NOON, 0, 1, "customer", NOON, None, NOON, "PICKING_UP"),
    ]
    upserted_df = (
        job.store.table.versions.read()
        .filter("_version > 1 AND order_id < 10")
        .select("order_id")
    )
    assert sorted_rows(upserted_df) == [(1,), (2,), (3,), (5,)]
