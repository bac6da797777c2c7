"""Tests for report boundary conditions, using small sets of synthetic chats."""

from collections import Counter
from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest

from chatlake.analytics import couriers, customers, flow, load
from chatlake.operators.enhance import enhance
from chatlake.scaling.skew import HotKeys
from tests.made_up import COURIER, CUSTOMER, NOON, make_df, make_message, order

SECONDS_PER_WEEK = 7 * 24 * 3600


@pytest.fixture(
    params=[HotKeys("order_id"), HotKeys("order_id", {1: 4})], ids=["whole", "cut"]
)
def hot_orders(request):
    return request.param


def create_chats_df(spark, *messages):
    return enhance(make_df(spark, "chat_messages", messages))


def test_turn_ends_when_sender_changes(spark, hot_orders):
    customer_messages = [make_message(1, CUSTOMER)] * 5 + [
        make_message(1, CUSTOMER, 10)
    ]
    messages_df = create_chats_df(
        spark,
        *customer_messages,
        make_message(1, COURIER, 10),
        make_message(1, COURIER, 30),
        make_message(1, CUSTOMER, 100)
    )
    assert sorted(flow.compute_turns(messages_df, hot_orders).collect()) == [
        (1, 1, CUSTOMER, NOON, NOON + 10, 6, None),
        (1, 2, COURIER, NOON + 10, NOON + 30, 2, 0),
        (1, 3, CUSTOMER, NOON + 100, NOON + 100, 1, 70),
    ]


def test_session_ends_only_when_gap_exceeds_30_minutes(spark, hot_orders):
    messages_df = create_chats_df(
        spark,
        make_message(1, 5),
        make_message(1, 6, 1800),
        make_message(1, 5, 3601),
        make_message(1, 7, 3601),
    )
    assert sorted(flow.sessionize_conversations(messages_df, hot_orders).collect()) == [
        (1, 1, NOON, NOON + 1800, 2, 2, None),
        (1, 2, NOON + 3601, NOON + 3601, 2, 2, 1801),
    ]


def test_message_with_same_second_reply_counts_as_answered(spark, hot_orders):
    answered_messages = [
        make_message(2, CUSTOMER),
        make_message(2, COURIER),
        make_message(1, CUSTOMER),
        make_message(1, COURIER),
    ]
    messages_df = create_chats_df(
        spark,
        *answered_messages,
        make_message(1, CUSTOMER, 1),
        make_message(1, CUSTOMER, 9, sender_app_type=None)
    )
    assert flow.find_waiting_conversations(messages_df, hot_orders).collect() == [
        (1, 2, NOON + 1, NOON, False)
    ]


def test_overlap_and_peak_concurrency_include_interval_endpoints(spark):
    intervals = {1: (0, 10), 2: (10, 20), 3: (20, 20), 4: (21, 30)}
    messages_df = create_chats_df(
        spark,
        *[
            make_message(order_id, CUSTOMER, offset)
            for order_id, bounds in intervals.items()
            for offset in bounds
        ]
    )
    overlaps_df = couriers.overlapping_threads(messages_df).select(
        "order_id", "overlapping_threads"
    )
    assert dict(overlaps_df.collect()) == {1: 1, 2: 2, 3: 1}
    peaks_df = load.compute_daily_peak_concurrency(
        messages_df, make_df(spark, "delivery_orders", [])
    )
    assert peaks_df.collect() == [(None, date(2024, 1, 15), 4, 2, NOON + 10)]


def test_contact_lookback_window_includes_start_and_excludes_end(spark):
    start_offsets = {1: 0, 2: 0, 3: SECONDS_PER_WEEK, 4: SECONDS_PER_WEEK + 1}
    history_df = customers.build_contact_history(
        create_chats_df(
            spark,
            *[
                make_message(order_id, CUSTOMER, offset)
                for order_id, offset in start_offsets.items()
            ]
        )
    )
    assert [row[3:] for row in sorted(history_df.collect())] == [
        (None, 0),
        (0, 0),
        (SECONDS_PER_WEEK, 2),
        (1, 1),
    ]


def test_weekly_load_uses_correct_local_hours_across_utc_offset_transitions(
    spark, hot_orders
):
    transitions = {
        "Europe/Warsaw": "2024-03-31T01:00:00Z",
        "Australia/Lord_Howe": "2024-04-06T15:00:00Z",
        "Asia/Kathmandu": "1985-12-31T18:30:00Z",
        "America/St_Johns": "2010-11-07T02:31:00Z",
        "Africa/Monrovia": "1972-01-07T00:44:30Z",
    }
    messages, expected = [], Counter()
    for order_id, (zone, transition) in enumerate(transitions.items()):
        transition_ts = int(datetime.fromisoformat(transition).timestamp())
        for sent_ts in range(transition_ts - 3600, transition_ts + 3600, 10):
            local_time = datetime.fromtimestamp(sent_ts, ZoneInfo(zone))
            expected[zone, local_time.isoweekday(), local_time.hour] += 1
            messages.append(make_message(order_id, CUSTOMER, sent_ts - NOON))
    orders_df = make_df(
        spark,
        "delivery_orders",
        [order(order_id, zone) for order_id, zone in enumerate(transitions)],
    )
    cities_df = make_df(
        spark,
        "cities",
        [{"city_code": zone, "time_zone": zone} for zone in transitions],
    )
    actual = load.compute_weekly_load(
        create_chats_df(spark, *messages), orders_df, cities_df, hot_orders
    ).collect()
    assert {row[:3]: row.messages for row in actual} == expected
