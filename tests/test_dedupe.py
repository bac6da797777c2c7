"""Test how counting duplicate messages is partitioned across tasks. All chats are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from chatlake.operators import dedupe
from chatlake.scaling import skew
from tests.made_up import CUSTOMER, make_df, make_message


def test_deduplication_keeps_partition_size_bounded(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 10)
    counts_by_order_id = dict.fromkeys(range(1_000), 1) | {7: 2, 8: 300}
    messages = [
        make_message(order_id, CUSTOMER, to_id=None)
        for order_id in Counter(counts_by_order_id).elements()
    ]
    deduplicated_df = dedupe.distinct_messages(
        make_df(spark, "chat_messages", messages)
    )
    rows = deduplicated_df.select(
        "order_id", "copies", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted((row.order_id, row.copies) for row in rows) == sorted(
        counts_by_order_id.items()
    )
    assert max(Counter(row.task for row in rows).values()) < 75
