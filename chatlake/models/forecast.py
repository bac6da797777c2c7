"""Forecast each city's daily new conversations, for support staffing.

A small city's daily count is mostly noise, so the model pools data across cities. The forecast is the product
of three factors: the linear trend in the weekly total of all cities, the city's recency-weighted share of that
total, and the city's weekday profile shrunk towards the global profile.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.analytics.load import count_daily_conversation_starts
from chatlake.operators.enhance import read_valid_messages
from chatlake.sources.tables import read_cities, read_orders
from chatlake.storage.workspace import materialize

FORECAST_START_DATE = date(2024, 6, 3)

# Half-life of the exponential recency weights. The full history is used.
HALF_LIFE_WEEKS = 10
# Recency-weighted conversation count at which the city and global weekday profiles get equal weight.
PROFILE_PRIOR = 1000
# The slope is shrunk by half when the week indices have this variance (about eight consecutive weeks).
TREND_PRIOR = 5.0


def forecast_daily(
    daily_counts: DataFrame, cities: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Return ``forecast_conversations`` per listed city for ``days`` days from ``start``, using all earlier history."""
    history = (
        _with_calendar_columns(
            daily_counts.join(cities, "city_code", "left_semi"), "start_date", start
        )
        .filter(F.col("week") < 0)
        .withColumn(
            "recent",
            F.col("conversations") * F.pow(F.lit(2), F.col("week") / HALF_LIFE_WEEKS),
        )
    )
    dates = F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1))))
    city_dates = cities.select("city_code", dates.alias("forecast_date"))
    weekday_totals = dict(history.groupBy("weekday").agg(F.sum("recent")).collect())
    grand_total = sum(weekday_totals.values())
    if not grand_total:
        return city_dates.withColumn("forecast_conversations", F.lit(0.0))

    intercept, slope = _fit_trend(history)
    weekly_total = F.greatest(intercept + slope * F.col("week"), F.lit(0.0))
    global_profile = F.get(
        F.lit([weekday_totals.get(day, 0) / grand_total for day in range(7)]),
        F.col("weekday"),
    )
    profile = (F.col("on_weekday") + PROFILE_PRIOR * global_profile) / (
        F.col("total") + PROFILE_PRIOR
    )

    city_totals = history.groupBy("city_code").agg(F.sum("recent").alias("total"))
    city_weekday_totals = history.groupBy("city_code", "weekday").agg(
        F.sum("recent").alias("on_weekday")
    )
    return (
        _with_calendar_columns(city_dates, "forecast_date", start)
        .join(city_totals, "city_code", "left")
        .join(city_weekday_totals, ["city_code", "weekday"], "left")
        .fillna(0)
        .select(
            *city_dates.columns,
            (weekly_total * F.col("total") / grand_total * profile).alias(
                "forecast_conversations"
            )
        )
    )


def _with_calendar_columns(df: DataFrame, date_col: str, start: date) -> DataFrame:
    """Add ``weekday`` and a ``week`` index, where week 0 begins at ``start``."""
    return df.withColumns(
        {
            "week": F.floor(F.datediff(date_col, F.lit(start)) / 7),
            "weekday": F.weekday(date_col),
        }
    )


def _fit_trend(history: DataFrame) -> tuple[float, float]:
    """Fit a weighted least-squares line to the weekly totals and return its week 0 intercept and regularised slope.

    Weeks are weighted by volume as well as recency, so outliers dated before data collection began have little effect.
    """
    weeks = history.groupBy("week").agg(
        F.sum("conversations").alias("total"), F.sum("recent").alias("weight")
    )
    x, y = F.col("week"), F.col("total")
    weighted_means = [
        F.sum(value * F.col("weight")) / F.sum("weight")
        for value in (x, y, x * x, x * y)
    ]
    mean_x, mean_y, mean_xx, mean_xy = weeks.agg(*weighted_means).first()
    slope = (mean_xy - mean_x * mean_y) / (mean_xx - mean_x**2 + TREND_PRIOR)
    return mean_y - slope * mean_x, slope


def forecast_city_conversations(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast four weeks of new conversations from ``start`` for every listed city, for support staffing.

    The model is fitted only on days before ``start``. Actual counts are included for comparison.
    """
    daily_counts = count_daily_conversation_starts(
        read_valid_messages(spark, data_dir), read_orders(spark, data_dir)
    )
    daily_counts = materialize(daily_counts, "daily-starts")
    actuals = daily_counts.toDF("city_code", "forecast_date", "actual_conversations")
    return (
        forecast_daily(daily_counts, read_cities(spark, data_dir), start)
        .join(actuals, ["city_code", "forecast_date"], "left")
        .fillna(0, ["actual_conversations"])
        .select(*actuals.columns, "forecast_conversations")
    )
