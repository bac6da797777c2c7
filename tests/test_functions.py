"""Test column expressions for timestamps, JSON and paths. Inputs are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatlake.functions import times
from chatlake.schemas import JsonField

FIELDS = [
    JsonField("id", "id", "bigint"),
    JsonField("on", "on", "boolean"),
    JsonField("name", "name", "string"),
]


def create_text_df(spark, values):
    return spark.createDataFrame(
        pa.table({"text": pa.array(list(values), pa.string())})
    )


def evaluate_expression(spark, expression, values):
    return dict(
        create_text_df(spark, values)
        .select("text", expression(F.col("text")))
        .collect()
    )


def test_accepts_only_valid_timestamps_in_canonical_format(spark):
    valid_timestamps = [
        "2024-02-29T18:05:09Z",
        "1970-01-01T00:00:00Z",
        "1969-12-31T23:59:59Z",
        "9999-12-31T23:59:59Z",
    ]
    invalid_timestamps = [
        "",
        "2023-02-29T18:05:09Z",
        "2024-13-01T18:05:09Z",
        "2024-02-29T24:00:00Z",
        "2024-02-29T18:05:60Z",
        "2024-02-29T18:05:09",
        "2024-02-29 18:05:09Z",
        "2024-02-29T18:05:09.0Z",
        "2024-02-29T18:05:09+00:00",
        "2024-02-29T18:05:09Z\n",
        " 2024-02-29T18:05:09Z",
        "1709229909",
    ]
    expected = dict.fromkeys(valid_timestamps, True) | dict.fromkeys(
        invalid_timestamps, False
    )
    assert evaluate_expression(spark, times.is_utc_time, expected) == expected


def test_utc_conversions_ignore_session_dst_transitions(spark):
    boundary_timestamps = [
        "2024-03-10T02:30:00Z",
        "2024-03-10T07:30:00Z",
        "2024-11-03T05:30:00Z",
        "1969-12-31T23:59:59Z",
    ]
    expected_seconds = {
        text: int(datetime.fromisoformat(text).timestamp())
        for text in boundary_timestamps
    }
    assert (
        evaluate_expression(spark, times.epoch_seconds, boundary_timestamps)
        == expected_seconds
    )
    formatted = evaluate_expression(
        spark,
        lambda text: times.format_utc_timestamp(times.epoch_seconds(text)),
        boundary_timestamps,
    )
    assert formatted == {text: text for text in boundary_timestamps}
    dates = evaluate_expression(
        spark,
        lambda text: times.utc_date(times.epoch_seconds(text)),
        boundary_timestamps,
    )
    assert dates == {
        text: date.fromisoformat(text[:10]) for text in boundary_timestamps
    }


def test_utc_midnight_seconds():
    assert (
        times.utc_midnight_seconds(date(2024, 4, 1))
        == datetime(2024, 4, 1, tzinfo=UTC).timestamp()
    )
