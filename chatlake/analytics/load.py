"""Chat volume and concurrency per city, for staffing and anomaly detection."""

import zoneinfo
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT
from chatlake.functions.times import MINUTE, hour_of_day, utc_midnight_seconds, utc_date
from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.orders import order_cities, with_city
from chatlake.plain_sql import CONVERSATIONS_CTE, ORDER_CITY_CTE, VALID_CTE
from chatlake.scaling.running import SortedGroups, total
from chatlake.scaling.skew import HotKeys, broadcast_if_small
from chatlake.sources.tables import find_hot_orders, read_cities, read_orders

# Since this date, all UTC offsets are multiples of 15 minutes and change on a quarter hour or one minute past it.
_QUARTER_HOUR_ZONES_SINCE = date(1980, 1, 1)


def count_daily_conversation_starts(
    messages: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count new ``conversations`` per ``city_code`` and UTC ``start_date``."""
    start_dates = messages.groupBy("order_id").agg(
        utc_date(F.min(SENT)).alias("start_date")
    )
    return (
        with_city(start_dates, orders)
        .groupBy("city_code", "start_date")
        .agg(F.count("*").alias("conversations"))
    )


def detect_volume_spikes(
    daily_counts: DataFrame, baseline_days: int = 28, threshold: float = 3
) -> DataFrame:
    """Return the days whose z-score against the trailing baseline exceeds ``threshold``; missing days count as 0."""
    baseline_window = (
        Window.partitionBy("city_code")
        .orderBy(F.unix_date("start_date"))
        .rangeBetween(-baseline_days, -1)
    )
    # Exact integer sums keep the standard deviation of a constant baseline at exactly 0 at any volume.
    count = F.col("conversations").cast("decimal(14, 0)")
    count_sum = F.sum(count).over(baseline_window)
    sum_of_squares = F.sum(count * count).over(baseline_window)
    z_score = F.try_divide(
        F.col("conversations") - F.col("baseline_mean"), F.col("baseline_stddev")
    )
    return (
        daily_counts.withColumns(
            {
                "baseline_mean": count_sum.cast("double") / baseline_days,
                "baseline_stddev": F.sqrt(
                    sum_of_squares * baseline_days - count_sum * count_sum
                )
                / baseline_days,
            }
        )
        .withColumn("z_score", z_score)
        .filter(F.round("z_score", 6) > threshold)
    )


def compute_daily_peak_concurrency(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute peak concurrent conversations per city and day from a running sum of per-second starts and ends."""
    spans = messages.groupBy("order_id").agg(
        F.min(SENT).alias("first"), F.max(SENT).alias("last")
    )
    events = F.array(
        F.struct(F.col("first").alias("second"), F.lit(1).alias("change")),
        F.struct((F.col("last") + 1).alias("second"), F.lit(-1).alias("change")),
    )
    deltas = (
        with_city(spans, orders)
        .select("city_code", F.inline(events))
        .groupBy("city_code", "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
    )
    concurrency = (
        SortedGroups.cut_all(deltas, ["city_code"], ["second"])
        .with_running(open=total(F.col("change")))
        .rows()
    )
    peak = F.max(F.struct("open", (-F.col("second")).alias("ago")))
    return (
        concurrency.filter(F.col("started") > 0)
        .groupBy("city_code", utc_date("second").alias("start_date"))
        .agg(
            F.sum("started").alias("started"),
            peak["open"].alias("peak_open"),
            (-peak["ago"]).alias("peak_at"),
        )
    )


def compute_weekly_load(
    messages: DataFrame, orders: DataFrame, cities: DataFrame, hot_orders: HotKeys
) -> DataFrame:
    """Count messages, conversations and couriers by local weekday and hour for cities with a supported time zone."""
    order_zones = order_cities(orders).join(
        broadcast_if_small(_filter_supported_time_zones(cities)), "city_code"
    )
    bucket_counts = messages.groupBy(
        "order_id", "courier_id", _sent_time_bucket().alias("moment")
    ).count()
    local_seconds = F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds("moment"), F.col("time_zone"))
    )
    return (
        hot_orders.join(bucket_counts, order_zones, ["order_id"])
        .withColumn("wall_clock", local_seconds)
        .withColumn("local_weekday", F.weekday(utc_date("wall_clock")) + 1)
        .withColumn("local_hour", hour_of_day("wall_clock"))
        .groupBy("city_code", "local_weekday", "local_hour")
        .agg(
            F.sum("count").alias("messages"),
            F.count_distinct("order_id").alias("conversations"),
            F.count_distinct("courier_id").alias("couriers"),
        )
    )


def _filter_supported_time_zones(cities: DataFrame) -> DataFrame:
    """Keep the cities whose time zone is both an IANA name and supported by Spark.

    Both checks are needed: Spark also accepts offsets and abbreviations, and may lack the newest IANA names.
    """
    time_zone = F.col("time_zone")
    iana_names = F.split(F.lit(" ".join(sorted(zoneinfo.available_timezones()))), " ")
    is_spark_supported = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), time_zone
    ).isNotNull()
    return cities.filter(
        F.array_contains(iana_names, time_zone) & is_spark_supported
    ).select("city_code", time_zone)


def _sent_time_bucket() -> Column:
    """Bucket the sent time for pre-aggregation before the join, preserving its local hour in every time zone."""
    past_first_minute = F.greatest(F.pmod(SENT, F.lit(15 * MINUTE)) - MINUTE, F.lit(0))
    return F.col(SENT) - F.when(
        F.col(SENT) >= utc_midnight_seconds(_QUARTER_HOUR_ZONES_SINCE),
        past_first_minute,
    ).otherwise(0)


def city_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a city's new chat volume spiked, which often indicates delivery problems.

    A spike is more than three standard deviations above the mean of the preceding 28 days.
    """
    return detect_volume_spikes(
        count_daily_conversation_starts(
            read_valid_messages(spark, data_dir), read_orders(spark, data_dir)
        )
    )


def peak_open_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent conversations per city and day.

    A conversation is open from its first message to its last, inclusive. Concurrency is measured whenever one starts.
    """
    return compute_daily_peak_concurrency(
        read_valid_messages(spark, data_dir), read_orders(spark, data_dir)
    )


def local_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's chat volume by local weekday and hour, for shift planning.

    Weekdays run from 1 (Monday) to 7. Daylight saving time applies; cities without a supported zone are excluded.
    """
    messages = read_valid_messages(spark, data_dir)
    orders = read_orders(spark, data_dir)
    return compute_weekly_load(
        messages, orders, read_cities(spark, data_dir), find_hot_orders(spark, data_dir)
    )


VOLUME_SPIKES_SQL = f"""
WITH {CONVERSATIONS_CTE},
daily AS (SELECT city_code, start_date, count(*) AS conversations FROM conversations GROUP BY ALL),
baselines AS (
    SELECT today.* EXCLUDE (back), avg(coalesce(past.conversations, 0)) AS baseline_mean,
           stddev_pop(coalesce(past.conversations, 0)) AS baseline_stddev
    FROM (SELECT *, unnest(generate_series(1, 28))::INT AS back FROM daily) today
    LEFT JOIN daily past
        ON past.city_code IS NOT DISTINCT FROM today.city_code AND past.start_date = today.start_date - back
    GROUP BY ALL
)
SELECT *, (conversations - baseline_mean) / baseline_stddev AS z_score
FROM baselines WHERE baseline_stddev > 0 AND round(z_score, 6) > 3
"""

DAILY_PEAK_CONCURRENCY_SQL = f"""
WITH {CONVERSATIONS_CTE},
spans AS (FROM conversations JOIN (SELECT order_id, max(sent) AS ended FROM valid GROUP BY ALL) USING (order_id)),
openings AS (
    SELECT *, (SELECT count(*) FROM spans other
               WHERE other.city_code IS NOT DISTINCT FROM this.city_code
                 AND this.started BETWEEN other.started AND other.ended) AS open_now
    FROM spans this
)
SELECT city_code, start_date, count(*) AS started, max(open_now) AS peak_open,
       first(openings.started ORDER BY open_now DESC, openings.started) AS peak_at
FROM openings GROUP BY city_code, start_date
"""

WEEKLY_LOAD_SQL = f"""
WITH {VALID_CTE}, {ORDER_CITY_CTE},
zones AS MATERIALIZED (FROM cities WHERE time_zone IN (SELECT name FROM pg_timezone_names()))
SELECT city_code, isodow(wall_clock)::INT AS local_weekday, hour(wall_clock)::INT AS local_hour,
       count(*) AS messages, count(DISTINCT order_id) AS conversations, count(DISTINCT courier_id) AS couriers
FROM (
    SELECT *, timezone(time_zone, to_timestamp(sent)) AS wall_clock
    FROM valid JOIN order_city USING (order_id) JOIN zones USING (city_code)
)
GROUP BY ALL
"""
