"""Data profiling for messages: distribution by month, app and candidate partition key, and field completeness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT, is_from_courier, is_from_customer_app
from chatlake.functions.times import utc_date, utc_month
from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.orders import with_city
from chatlake.plain_sql import ORDER_CITY_CTE, VALID_CTE, utc_timestamp_sql
from chatlake.quality.checks import months_late
from chatlake.schemas import MESSAGE_COLUMNS, MESSAGE_FIELDS
from chatlake.sources.tables import read_chat_messages, read_orders


def run_periods(messages: DataFrame) -> DataFrame:
    """Count messages and conversations by run and month sent."""
    return (
        messages.groupBy("run_date", utc_month(SENT).alias("sent_month"))
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("order_id").alias("conversations"),
        )
        .withColumn("months_late", months_late(F.col("sent_month")))
        .withColumn(
            "run_share",
            F.col("messages") / F.sum("messages").over(Window.partitionBy("run_date")),
        )
        .select(
            "run_date",
            "sent_month",
            "months_late",
            "messages",
            "conversations",
            "run_share",
        )
    )


def app_coverage(messages: DataFrame) -> DataFrame:
    """Return each sender app's role and its counts of messages, conversations and empty conversations."""
    role = (
        F.when(is_from_courier(), "courier")
        .when(is_from_customer_app(), "customer")
        .otherwise("neither")
    )
    order_app_counts = messages.groupBy("order_id", "sender_app_type").agg(
        F.count("*").alias("messages")
    )
    is_empty = F.bool_and(F.col("counted_as") == "neither").over(
        Window.partitionBy("order_id")
    )
    return (
        order_app_counts.withColumn("counted_as", role)
        .withColumn("is_empty", is_empty)
        .groupBy("sender_app_type", "counted_as")
        .agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("conversations"),
            F.count_if("is_empty").alias("empty_conversations"),
        )
    )


def profile_partition_keys(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute cardinality and skew statistics for each candidate partition key."""
    with_dates = messages.withColumns(
        {"year_month": utc_month(SENT), "sent_date": utc_date(SENT)}
    )
    keys = [
        "year_month",
        "sent_date",
        "order_stage",
        "sender_app_type",
        "order_id",
        "courier_id",
        "customer_id",
    ]
    # Grouping sets compute the group sizes for all message-level keys in one scan and one shuffle.
    message_groups = with_dates.groupingSets([[key] for key in keys], *keys).agg(
        F.coalesce(*[F.when(F.grouping(key) == 0, key) for key in keys]).alias(
            "candidate"
        ),
        F.count("*").alias("size"),
    )
    all_null = F.least(*[F.col(key).isNull() for key in keys])
    city_groups = (
        with_city(messages.groupBy("order_id").count(), orders)
        .groupBy("city_code")
        .agg(F.lit("city_code").alias("candidate"), F.sum("count").alias("size"))
    )
    groups = message_groups.select(
        "candidate", "size", all_null.alias("is_null")
    ).unionByName(
        city_groups.select(
            "candidate", "size", F.col("city_code").isNull().alias("is_null")
        )
    )
    return groups.groupBy("candidate").agg(
        F.count("*").alias("value_count"),
        F.sum(F.when(F.col("is_null"), F.col("size")).otherwise(0)).alias("null_rows"),
        F.min("size").alias("min_rows"),
        F.max("size").alias("max_rows"),
        (F.max("size") / F.sum("size")).alias("max_share"),
        (F.stddev_pop("size") / F.avg("size")).alias("variation"),
    )


def field_completeness(raw_messages: DataFrame) -> DataFrame:
    """Compute the count and rate of null or blank values per run and field, and the rate change from the prior run."""
    missing_counts = [
        F.count_if(
            F.isnull(
                F.nullif(F.trim(name), F.lit("")) if sql_type == "string" else name
            )
        ).alias(name)
        for _, name, sql_type in MESSAGE_FIELDS
    ]
    previous_share = F.lag("missing_share").over(
        Window.partitionBy("field").orderBy("run_date")
    )
    return (
        raw_messages.groupBy("run_date")
        .agg(F.count("*").alias("messages"), *missing_counts)
        .unpivot(["run_date", "messages"], list(MESSAGE_COLUMNS), "field", "missing")
        .withColumn("missing_share", F.col("missing") / F.col("messages"))
        .withColumn("share_change", F.col("missing_share") - previous_share)
    )


def batch_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run by month sent to detect late-arriving messages and clock errors.

    ``months_late`` is 0 for the month before the run, and negative for messages dated after that.
    """
    return run_periods(read_valid_messages(spark, data_dir))


def sender_app_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume per sender app to show what the mart excludes by counting only two apps.

    A conversation is empty if none of its messages comes from a counted app.
    """
    return app_coverage(read_valid_messages(spark, data_dir))


def partition_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare eight candidate partition keys by cardinality and skew.

    Nulls form their own group. ``variation`` is the coefficient of variation (stddev / mean) of the group sizes.
    """
    return profile_partition_keys(
        read_valid_messages(spark, data_dir), read_orders(spark, data_dir)
    )


def message_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each field's missing rate across runs to detect when an app stops populating it.

    A field is missing if it is null, empty or only spaces. Invalid messages are included.
    """
    return field_completeness(read_chat_messages(spark, data_dir))


RUN_PERIODS_SQL = f"""
WITH {VALID_CTE}
SELECT run_date, sent_month, (date_diff('month', sent_month, run_date) - 1)::INT AS months_late,
       count(*) AS messages, count(DISTINCT order_id) AS conversations,
       count(*) / sum(count(*)) OVER (PARTITION BY run_date) AS run_share
FROM (SELECT *, date_trunc('month', {utc_timestamp_sql("sent")})::DATE AS sent_month FROM valid)
GROUP BY run_date, sent_month
"""

APP_COVERAGE_SQL = f"""
WITH {VALID_CTE},
counted AS (SELECT order_id FROM valid WHERE sender_app_type IN ('Courier App', 'Customer iOS'))
SELECT sender_app_type,
       CASE sender_app_type WHEN 'Courier App' THEN 'courier' WHEN 'Customer iOS' THEN 'customer'
            ELSE 'neither' END AS counted_as,
       count(*) AS messages, count(DISTINCT order_id) AS conversations,
       count(DISTINCT order_id) FILTER (order_id NOT IN (FROM counted)) AS empty_conversations
FROM valid GROUP BY sender_app_type
"""

KEY_PROFILE_SQL = f"""
WITH {VALID_CTE}, {ORDER_CITY_CTE},
candidates AS (
    SELECT message_sent_time[:7] AS year_month, message_sent_time[:10] AS sent_date, city_code, order_stage,
           sender_app_type, order_id::TEXT AS order_id, courier_id::TEXT AS courier_id,
           customer_id::TEXT AS customer_id
    FROM valid LEFT JOIN order_city USING (order_id)
),
sizes AS (
    SELECT candidate, value, count(*) AS size
    FROM candidates UNPIVOT INCLUDE NULLS (value FOR candidate IN (COLUMNS(*))) GROUP BY ALL
)
SELECT candidate, count(*) AS value_count, coalesce(max(size) FILTER (value IS NULL), 0) AS null_rows,
       min(size) AS min_rows, max(size) AS max_rows, max(size) / sum(size) AS max_share,
       stddev_pop(size) / avg(size) AS variation
FROM sizes GROUP BY candidate
"""

FIELD_COMPLETENESS_SQL = """
WITH texts AS (SELECT run_date, COLUMNS(* EXCLUDE (run_date))::TEXT FROM chat_messages)
SELECT *, missing / messages AS missing_share,
       missing_share - lag(missing / messages) OVER (PARTITION BY field ORDER BY run_date) AS share_change
FROM (
    SELECT run_date, count(*) AS messages, field, count(*) FILTER (coalesce(trim(value, ' '), '') = '') AS missing
    FROM texts UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (run_date)))) GROUP BY ALL
)
"""
