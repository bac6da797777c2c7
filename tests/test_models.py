"""Tests for model accuracy on held-out chats and for data leakage. Additional chats defined here are synthetic."""

import math
import statistics
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlake.functions.times import utc_midnight_seconds
from chatlake.models import openings
from chatlake.models.anomalies import unusual_conversations
from chatlake.models.forecast import (
    FORECAST_START_DATE,
    forecast_city_conversations,
    forecast_daily,
)
from chatlake.models.segments import CHAT_STYLES_SQL, STYLE_FEATURES, courier_segments
from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.features import DELAY_COLUMN
from chatlake.plain_sql import CONVERSATIONS_CTE
from chatlake.sources.tables import read_orders
from tests.made_up import (
    COURIER,
    CUSTOMER,
    NOON,
    edge_case_tables,
    make_message,
    order,
    write_tables,
)
from tests.support import assert_matches_sql, assert_same_rows, sorted_rows, run_sql

CUTOFF = utc_midnight_seconds(openings.TRAINING_CUTOFF)
PREDICTORS = [openings.predict_unanswered, openings.predict_response_delay]


def query_actual_delays(data_dir, condition):
    query = f"WITH {CONVERSATIONS_CTE} SELECT order_id, delay FROM conversations WHERE {condition}"
    return dict(sorted_rows(run_sql(query, data_dir)))


def test_unanswered_model_outperforms_base_rate(spark, medium_dir):
    base_rate = statistics.mean(
        delay is None
        for delay in query_actual_delays(medium_dir, f"started < {CUTOFF}").values()
    )
    predictions = openings.predict_unanswered(spark, medium_dir).collect()
    actual_delays = query_actual_delays(medium_dir, f"started >= {CUTOFF}")
    assert sorted(row[:2] for row in predictions) == sorted(
        (order_id, delay is None) for order_id, delay in actual_delays.items()
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    squared_error = sum((row.probability - row.unanswered) ** 2 for row in predictions)
    assert (
        squared_error / sum((base_rate - row.unanswered) ** 2 for row in predictions)
        <= 0.95
    )


def test_delay_model_outperforms_median_baseline(spark, medium_dir):
    median_delay = statistics.median(
        query_actual_delays(medium_dir, f"started + delay < {CUTOFF}").values()
    )
    predictions = openings.predict_response_delay(spark, medium_dir).collect()
    assert dict(row[:2] for row in predictions) == query_actual_delays(
        medium_dir, f"started >= {CUTOFF}"
    )
    assert all(0 <= row.predicted_delay_seconds < math.inf for row in predictions)
    log_actual, log_predicted = np.log1p(
        [row[1:] for row in predictions if row.delay_seconds is not None]
    ).T
    assert (
        np.abs(log_predicted - log_actual).sum()
        / np.abs(math.log1p(median_delay) - log_actual).sum()
        <= 0.95
    )


@pytest.mark.parametrize("predict", PREDICTORS)
def test_prediction_uses_only_first_second_of_chat(spark, tmp_path, predict):
    tables = edge_case_tables(seed=1)
    cutoff_offset = CUTOFF - NOON
    unseen_values = {"sender_app_type": None, "order_stage": "NEW", "courier_id": None}
    base_messages = [
        *tables["chat_messages"],
        make_message(900, CUSTOMER, cutoff_offset - 5),
        make_message(901, CUSTOMER, cutoff_offset, **unseen_values),
    ]
    base_messages += [make_message(902, CUSTOMER, cutoff_offset)]
    future_messages = [
        make_message(order_id, COURIER, cutoff_offset + 1, order_stage="DELIVERED")
        for order_id in (900, 901, 902)
    ]

    def get_predictions(dir_name, messages):
        predictions_df = predict(
            spark,
            write_tables(tmp_path / dir_name, **tables | {"chat_messages": messages}),
        )
        return {
            order_id: prediction for order_id, _, prediction in predictions_df.collect()
        }

    baseline = get_predictions("before", base_messages)
    assert {901, 902} <= baseline.keys() and all(
        0 <= value < math.inf for value in baseline.values()
    )
    assert get_predictions("after", base_messages + future_messages) == pytest.approx(
        baseline
    )


@pytest.mark.parametrize("predict", PREDICTORS)
@pytest.mark.parametrize(
    "past",
    [
        [],
        [make_message(1, CUSTOMER)],
        [make_message(1, CUSTOMER), make_message(1, COURIER, 9)],
    ],
)
def test_predicts_with_little_or_no_training_data(spark, tmp_path, predict, past):
    data_dir = write_tables(
        tmp_path, chat_messages=[*past, make_message(2, CUSTOMER, CUTOFF - NOON)]
    )
    ((order_id, _, prediction),) = predict(spark, data_dir).collect()
    assert order_id == 2 and 0 <= prediction < math.inf


def test_delay_model_learns_effect_for_rarest_of_500_cities(spark):
    city_id = F.least(F.floor(F.col("id") / 48), F.lit(499))
    train_df = spark.range(499 * 48 + 24).select(
        F.col("id").alias("courier_id"),
        city_id.cast("string").alias("city_code"),
        (F.col("id") % 24).cast("int").alias("hour"),
        F.lit("customer").alias("side"),
        F.lit(1).alias("stage"),
        F.when(city_id == 499, 3000).otherwise(30).alias(DELAY_COLUMN),
    )
    unseen_couriers_df = train_df.where("hour = 0").withColumn(
        "courier_id", F.lit(-1).cast("bigint")
    )
    effects = dict(
        openings.fit_delay(train_df)
        .score(unseen_couriers_df)
        .select("city_code", "effect")
        .collect()
    )
    assert effects["499"] > effects["0"] + 3


def test_forecast_uses_history_from_40_weeks_ago(spark):
    cities_df = spark.createDataFrame([("AAA",), ("OLD",)], "city_code string")
    daily_rows = [
        (city, FORECAST_START_DATE - timedelta(weeks=weeks_ago), 100)
        for city, weeks_ago in [("AAA", 1), ("OLD", 40)]
    ]
    daily_df = spark.createDataFrame(
        daily_rows, "city_code string, start_date date, conversations bigint"
    )
    forecasts = dict(
        forecast_daily(daily_df, cities_df, FORECAST_START_DATE, days=1)
        .drop("forecast_date")
        .collect()
    )
    assert 0 < forecasts["OLD"] < forecasts["AAA"] and sum(
        forecasts.values()
    ) == pytest.approx(100)


def test_model_save_and_load_preserves_scores(spark, small_dir, tmp_path):
    features_df = openings.opening_features(
        read_valid_messages(spark, small_dir), read_orders(spark, small_dir)
    )
    train_df, test_df = openings.split_by_date(
        spark.createDataFrame(features_df.toArrow()), openings.TRAINING_CUTOFF
    )
    model = openings.fit_unanswered(train_df)
    model.save(str(tmp_path))
    assert_same_rows(
        openings.OpeningModel.load(spark, str(tmp_path)).score(test_df),
        model.score(test_df),
    )


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    segments_df = courier_segments(spark, medium_dir)
    assert_matches_sql(segments_df.drop("segment"), CHAT_STYLES_SQL, medium_dir)
    couriers_pdf = segments_df.toArrow().to_pandas()
    points = couriers_pdf[STYLE_FEATURES].to_numpy()
    labels = couriers_pdf["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() / (
        (points - points.mean(axis=0)) ** 2
    ).sum() <= 0.5


def test_segmentation_handles_edge_cases_and_single_courier(
    spark, awkward_dir, tmp_path
):
    for data_dir in [
        awkward_dir,
        write_tables(tmp_path, chat_messages=[make_message(1, COURIER)]),
    ]:
        segments_df = courier_segments(spark, data_dir)
        assert_matches_sql(
            segments_df.where("segment between 0 and 3").drop("segment"),
            CHAT_STYLES_SQL,
            data_dir,
        )


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    daily_counts_sql = f"WITH {CONVERSATIONS_CTE} SELECT city_code, start_date, count(*) FROM conversations GROUP BY ALL"
    counts = {
        (city, (day - FORECAST_START_DATE).days): count
        for city, day, count in sorted_rows(run_sql(daily_counts_sql, medium_dir))
    }
    forecasts = forecast_city_conversations(spark, medium_dir).collect()
    assert (
        len({row[:2] for row in forecasts})
        == len(forecasts)
        == 28 * run_sql("FROM cities", medium_dir).num_rows
    )
    model_error = naive_error = 0
    for city, day, actual, forecast in forecasts:
        days_ahead = (day - FORECAST_START_DATE).days
        assert actual == counts.get((city, days_ahead), 0) and 0 <= forecast < math.inf
        model_error += abs(forecast - actual)
        naive_error += abs(counts.get((city, days_ahead % 7 - 7), 0) - actual)
    assert model_error < naive_error


def test_forecast_has_no_leakage_from_forecast_period(spark, tmp_path):
    tables = edge_case_tables(seed=1)
    start_date = date(2024, 3, 4)
    spike_messages = [
        make_message(order_id, CUSTOMER, utc_midnight_seconds(start_date) - NOON)
        for order_id in range(900, 950)
    ]
    tables["delivery_orders"] += [order(row["order_id"]) for row in spike_messages]

    def get_forecasts(dir_name, messages):
        data_dir = write_tables(
            tmp_path / dir_name, **tables | {"chat_messages": messages}
        )
        return {
            row[:2]: row[3]
            for row in forecast_city_conversations(
                spark, data_dir, start_date
            ).collect()
        }

    baseline = get_forecasts("calm", tables["chat_messages"])
    assert baseline["AAA", start_date] > 0 and baseline["NIL", start_date] == 0
    assert get_forecasts(
        "rush", tables["chat_messages"] + spike_messages
    ) == pytest.approx(baseline)


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    def make_chat(order_id, senders, interval_seconds=60, stages=("PICKING_UP",) * 100):
        return [
            make_message(order_id, sender, interval_seconds * i, order_stage=stages[i])
            for i, sender in enumerate(senders)
        ]

    normal_senders = [CUSTOMER, COURIER] * 2
    anomalies = {
        "length": make_chat(1, normal_senders * 25),
        "pace": make_chat(2, normal_senders, interval_seconds=86_400),
        "senders": make_chat(3, [CUSTOMER, COURIER, 77, COURIER]),
        "stages": make_chat(4, normal_senders, stages=["DELIVERED", "PICKING_UP"] * 2),
    }
    chats = [
        *anomalies.values(),
        *[
            make_chat(order_id, normal_senders, interval_seconds=40 + order_id % 60)
            for order_id in range(5, 401)
        ],
    ]
    data_dir = write_tables(
        tmp_path, chat_messages=[row for rows in chats for row in rows]
    )
    ranked_rows = unusual_conversations(spark, data_dir).collect()
    assert len(ranked_rows) == len(chats)
    assert {
        row.order_id: row.main_reason for row in ranked_rows if row.is_unusual
    } == dict(enumerate(anomalies, start=1))


def test_all_edge_case_chats_are_ranked_by_anomaly_score(
    spark, awkward_dir, cluster_like
):
    ranked_rows = unusual_conversations(spark, awkward_dir).collect()
    assert sorted(row.order_id for row in ranked_rows) == sorted(
        query_actual_delays(awkward_dir, "true")
    )
    for row in ranked_rows:
        assert row.anomaly_rank == 1 + sum(
            other.anomaly_score > row.anomaly_score for other in ranked_rows
        )
