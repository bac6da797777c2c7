"""Tests for the size limits on text batches transferred between Spark and Python."""

from pyspark.sql import functions as F

from chatlake.llm.frames import (
    BATCH_BYTES,
    TRANSFER_BYTES,
    TRANSFER_SETTING,
    annotate_batches,
    to_utf8_bytes,
)

TEXT_BYTES = 100_000


def with_batch_sizes(session):
    docs = session.range(200, numPartitions=1).select(
        F.repeat(F.lit("a"), TEXT_BYTES).alias("text")
    )
    return annotate_batches(
        docs,
        lambda texts: [(sum(map(len, texts)),)] * len(texts),
        "batch bigint",
        to_utf8_bytes("text"),
    )


def test_transfer_and_batch_sizes_are_bounded(spark):
    sizes_df = with_batch_sizes(spark.newSession())
    transfer_size = F.pandas_udf(lambda texts: texts.str.len() * len(texts), "bigint")(
        "text"
    ).alias("transfer")
    batch_size, transfer_size = (
        sizes_df.select("batch", transfer_size)
        .agg(F.max("batch"), F.max("transfer"))
        .first()
    )
    assert batch_size <= BATCH_BYTES and transfer_size <= TRANSFER_BYTES + TEXT_BYTES


def test_explicit_transfer_setting_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(TRANSFER_SETTING, "16m")
    with_batch_sizes(session)
    assert session.conf.get(TRANSFER_SETTING) == "16m"
