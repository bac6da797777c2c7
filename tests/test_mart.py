"""Tests for the conversation mart, its features and data quality checks, using synthetic chats with hand-computed results."""

import pytest

from chatlake.errors import DataQualityError
from chatlake.operators import enhance as enhancing
from chatlake.operators import features
from chatlake.operators.enhance import (
    enhance,
    enhance_messages,
    rejected_messages,
    rejects,
)
from chatlake.operators.mart import (
    MART_COLUMNS,
    build_mart,
    conversation_mart,
    join_feature_tables,
)
from chatlake.quality.audits import unmatched_conversations
from chatlake.quality.repairs import repair_timestamps, suggest_cities
from chatlake.storage.datasets import read_csv
from tests.made_up import (
    COURIER,
    CUSTOMER,
    NOON,
    make_df,
    make_message,
    order,
    write_tables,
)
from tests.support import assert_same_rows

CHATS = {
    "ordinary": [
        make_message(10, CUSTOMER),
        make_message(10, CUSTOMER, 60),
        make_message(10, COURIER, 300, order_stage="DELIVERED"),
    ],
    "one-sided": [make_message(11, COURIER, order_stage="")],
    "uncounted app": [
        make_message(12, CUSTOMER, sender_app_type="Customer Android"),
        make_message(12, COURIER, 600),
    ],
    "two flags": [
        make_message(13, CUSTOMER),
        make_message(13, COURIER, 60, chat_started_by_message=True, order_stage=None),
    ],
    "no flag": [make_message(14, CUSTOMER, chat_started_by_message=None)],
    "same second": [
        make_message(15, CUSTOMER),
        make_message(15, COURIER, order_stage="DELIVERED"),
    ],
    "unknown order": [make_message(16, CUSTOMER)],
    "invalid": [
        make_message(None, CUSTOMER),
        make_message(10, None, -5),
        make_message(10, COURIER, message_sent_time="soon"),
    ],
}
MESSAGES = [row for rows in CHATS.values() for row in rows]
ORDERS = [
    order(10, "BBB"),
    order(10, "AAA"),
    order(11, 'X, "y" '),
    order(12, "N/A"),
    order(13, "007"),
]
ORDERS += [order(14), order(15, ""), order(17), order(None)]
EXPECTED_MART_ROWS = [
    (10, "AAA", NOON + 300, NOON, 1, 2, "customer", NOON, 300, NOON + 300, "DELIVERED"),
    (11, 'X, "y" ', NOON, None, 1, 0, "courier", NOON, None, NOON, ""),
    (
        12,
        "N/A",
        NOON + 600,
        None,
        1,
        0,
        "customer",
        NOON,
        600,
        NOON + 600,
        "PICKING_UP",
    ),
    (13, "007", NOON + 60, NOON, 1, 1, "customer", NOON, 60, NOON + 60, None),
    (15, None, NOON, NOON, 1, 1, "courier", NOON, 0, NOON, "DELIVERED"),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data", chat_messages=MESSAGES, delivery_orders=ORDERS
    )


def test_parquet_and_csv_outputs_contain_expected_rows(spark, data_dir, tmp_path):
    mart_df = conversation_mart(spark, data_dir, str(tmp_path))
    assert sorted(mart_df.collect()) == EXPECTED_MART_ROWS
    assert_same_rows(
        read_csv(spark, str(tmp_path / "mart.csv"), mart_df.schema), mart_df
    )
    assert (tmp_path / "mart" / "city_code=007").is_dir()
    headers = {
        part_file.read_text().splitlines()[0]
        for part_file in (tmp_path / "mart.csv").glob("*.csv")
    }
    assert headers == {",".join(MART_COLUMNS)}


def test_overwrite_removes_stale_partitions_and_preserves_leading_zeros(
    spark, data_dir, tmp_path
):
    conversation_mart(spark, data_dir, str(tmp_path))
    numeric_code_dir = write_tables(
        tmp_path / "later", chat_messages=MESSAGES, delivery_orders=[order(13, "007")]
    )
    assert conversation_mart(spark, numeric_code_dir, str(tmp_path)).collect() == [
        EXPECTED_MART_ROWS[3]
    ]


def test_mart_counts_additional_customer_app_types(spark):
    messages_df = enhance(make_df(spark, "chat_messages", CHATS["uncounted app"]))
    mart_df = build_mart(
        messages_df,
        make_df(spark, "delivery_orders", ORDERS),
        ["Customer iOS", "Customer Android"],
    )
    assert mart_df.select(
        "first_customer_message", "num_messages_customer"
    ).collect() == [(NOON, 1)]


def test_response_delay_uses_first_message_from_any_other_sender(spark):
    messages = [
        make_message(1, 5),
        make_message(1, 5, 3),
        make_message(1, 9, 8),
        make_message(1, 4, 7),
        make_message(1, 4, 20),
    ]
    assert features.response_delays(
        enhance(make_df(spark, "chat_messages", messages))
    ).collect() == [(1, 7)]


def test_aggregates_use_max_stage_instead_of_latest(spark):
    messages_df = enhance(make_df(spark, "chat_messages", CHATS["ordinary"]))
    assert (
        features.aggregates(messages_df).first()[features.LAST_STAGE_COLUMN]
        == "PICKING_UP"
    )
    assert (
        features.last_stages(messages_df).first()[features.LAST_STAGE_COLUMN]
        == "DELIVERED"
    )


def test_quarantine_preserves_invalid_messages_and_is_idempotent(
    spark, data_dir, tmp_path
):
    rejected_messages(spark, data_dir, str(tmp_path))
    rejected_by_reason = {
        row.reason: row.asDict()
        for row in rejected_messages(spark, data_dir, str(tmp_path)).collect()
    }
    reasons = ["missing_order_id", "missing_from_id", "bad_time"]
    assert rejected_by_reason == {
        reason: row | {"reason": reason}
        for reason, row in zip(reasons, CHATS["invalid"])
    }
    assert spark.read.parquet(str(tmp_path / "rejected_by_run")).count() == len(reasons)


def test_enhance_messages_raises_on_row_count_mismatch(spark, data_dir, monkeypatch):
    monkeypatch.setattr(enhancing, "rejects", lambda messages_df: messages_df.limit(0))
    with pytest.raises(DataQualityError, match="15 messages were delivered but 12"):
        enhance_messages(spark, data_dir)


def test_repairs_only_unambiguous_timestamps(spark):
    expected_repairs = {
        "2024-01-15T12:00:00Z ": "padding",
        "2024-01-15T12:00:00.999Z": "fraction",
        "2024-01-15T17:45:00+05:45": "offset",
        "2024-01-15T09:00:00-03:00": "offset",
        str(NOON): "epoch_seconds",
    }
    unrepairable_timestamps = [
        "2024-01-15T12:00:00",
        "01/02/2024 12:00",
        "2023-02-29T12:00:00.5Z",
        "",
    ]
    messages = [
        make_message(1, CUSTOMER, message_sent_time=timestamp)
        for timestamp in [*expected_repairs, *unrepairable_timestamps]
    ]
    repaired_rows = repair_timestamps(
        rejects(make_df(spark, "chat_messages", messages))
    ).collect()
    assert {row.original_time: row.repair for row in repaired_rows} == expected_repairs
    assert {row.message_sent_time for row in repaired_rows} == {"2024-01-15T12:00:00Z"}


def test_suggests_matches_for_unknown_city_codes_when_available(spark):
    city_codes = ["AAA", "aaa", " AAA", "42", "0420", "ZZZ", "", None]
    orders_df = make_df(
        spark,
        "delivery_orders",
        [order(order_id, code) for order_id, code in enumerate(city_codes)],
    )
    suggestions_df = suggest_cities(
        orders_df,
        make_df(spark, "cities", [{"city_code": "AAA"}, {"city_code": "042"}]),
    )
    expected = {"aaa": "AAA", " AAA": "AAA", "42": "042", "0420": None, "ZZZ": None}
    assert dict(suggestions_df.drop("order_count").collect()) == expected


def test_preserves_city_codes_that_are_invalid_partition_values(spark, tmp_path):
    city_codes = dict(
        enumerate(["X" * 300, "/" * 80, "é" * 200, "__HIVE_DEFAULT_PARTITION__", None])
    )
    messages = [make_message(order_id, CUSTOMER) for order_id in city_codes]
    orders = [order(*row) for row in city_codes.items()]
    data_dir = write_tables(tmp_path, chat_messages=messages, delivery_orders=orders)
    mart_df = conversation_mart(spark, data_dir, str(tmp_path))
    for output_df in (
        mart_df,
        read_csv(spark, str(tmp_path / "mart.csv"), mart_df.schema),
    ):
        assert dict(output_df.select("order_id", "city_code").collect()) == city_codes
