"""Tests for physical plan properties that determine job performance on a large cluster."""

import re

import pytest

from chatlake.jobs import JOBS, TOPICS
from chatlake.operators import features
from chatlake.operators.enhance import (
    read_by_year_month,
    read_period,
    read_valid_messages,
)
from chatlake.operators.mart import build_mart
from chatlake.sources.json_lines import parse_lines
from chatlake.sources.tables import read_message_feed, read_orders
from tests.support import physical_plan


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def test_mart_scans_messages_once_and_shuffles_only_aggregates(
    spark, small_dir, cluster_like
):
    mart_df = build_mart(
        read_valid_messages(spark, small_dir), read_orders(spark, small_dir)
    )
    operators = get_plan_operators(mart_df)
    shuffle_inputs = [
        upstream
        for upstream, operator in zip(operators, operators[1:])
        if operator == "Exchange"
    ]
    assert len(shuffle_inputs) == 3
    assert all(operator.endswith("Aggregate") for operator in shuffle_inputs)
    assert physical_plan(mart_df).count("chat_messages.parquet") == 1
    assert not re.search(
        "customer_id|courier_id|to_id|run_date", physical_plan(mart_df)
    )


def test_first_sender_sides_avoids_shuffle_and_pushes_down_filter(spark, small_dir):
    senders_df = features.first_sender_sides(read_valid_messages(spark, small_dir))
    assert "Exchange" not in get_plan_operators(senders_df)
    assert "EqualTo(chat_started_by_message,true)" in physical_plan(senders_df)


def test_read_period_prunes_partitions(spark, small_dir, tmp_path):
    read_by_year_month(spark, small_dir, str(tmp_path))
    # Corrupt the files for all other months so the read fails unless their partitions are pruned.
    for file in (tmp_path / "enhanced").rglob("*.parquet"):
        if file.parent.name != "month=2":
            file.write_text("not Parquet")
    for period in [{"year": 2024, "month": 2}, {"month": 2}]:
        timestamp_rows = (
            read_period(spark, str(tmp_path / "enhanced"), **period)
            .select("message_sent_time")
            .collect()
        )
        assert {timestamp[:7] for (timestamp,) in timestamp_rows} == {"2024-02"}


def test_filters_do_not_reparse_json(spark, small_dir):
    parsed_df = parse_lines(read_message_feed(spark, small_dir)).filter(
        "order_id > 0 and not is_corrupt"
    )
    assert physical_plan(parsed_df).count("from_json") == 1


def test_slowest_conversations_by_city_applies_top_n_before_shuffle(spark, small_dir):
    plan = physical_plan(JOBS["slowest_conversations_by_city"](spark, small_dir))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize("job", TOPICS["Reports"], ids=lambda job: job.__name__)
def test_reports_avoid_cross_joins_python_udfs_and_single_partitions(
    spark, small_dir, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|SinglePartition",
        physical_plan(job(spark, small_dir)),
    )
