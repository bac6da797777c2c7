"""First-reply delay metrics for conversations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT, is_from_courier
from chatlake.functions.times import utc_date, utc_month
from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.features import DELAY_COLUMN, STARTED_AT_COLUMN, first_replies
from chatlake.operators.orders import with_city
from chatlake.plain_sql import CONVERSATIONS_CTE, REPLIES_CTE, VALID_CTE
from chatlake.scaling.ranks import histogram_percentile, value_histogram
from chatlake.sources.tables import read_orders

BUCKET_STARTS = (0, 30, 60, 120, 300, 600, 1800, 3600)


def read_city_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each conversation in ``data_dir`` with its start time, first-reply delay and city, if known."""
    return with_city(
        first_replies(read_valid_messages(spark, data_dir)),
        read_orders(spark, data_dir),
    )


def summarize_monthly_replies(replies: DataFrame) -> DataFrame:
    """Compute conversation counts and exact delay statistics per city and month."""
    group_keys = ["city_code", "start_month"]
    monthly_replies = replies.withColumn("start_month", utc_month(STARTED_AT_COLUMN))
    histogram = value_histogram(
        monthly_replies, group_keys, DELAY_COLUMN, F.count("*").alias("conversations")
    )
    total_delay = F.sum(F.col(DELAY_COLUMN).cast("double") * F.col("occurrences"))
    return histogram.groupBy(*group_keys).agg(
        F.sum("conversations").alias("conversations"),
        F.sum("occurrences").alias("answered"),
        F.try_divide(total_delay, F.sum("occurrences")).alias("mean_delay_seconds"),
        histogram_percentile(DELAY_COLUMN, 50).alias("p50_delay_seconds"),
        histogram_percentile(DELAY_COLUMN, 90).alias("p90_delay_seconds"),
    )


def get_slowest_replies_per_city(replies: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` slowest first replies per city. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("city_code").orderBy(
        F.desc(DELAY_COLUMN), "order_id"
    )
    return (
        replies.filter(F.col(DELAY_COLUMN).isNotNull())
        .withColumn("delay_rank", F.row_number().over(rank_window))
        .filter(F.col("delay_rank") <= top_n)
        .select(
            "city_code",
            "delay_rank",
            "order_id",
            F.col(DELAY_COLUMN).alias("delay_seconds"),
            STARTED_AT_COLUMN,
        )
    )


def compute_delay_histogram(
    messages: DataFrame, bucket_starts: Sequence[int] = BUCKET_STARTS
) -> DataFrame:
    """Count conversations per opener and delay bucket, with the cumulative share; unanswered ones come last."""
    courier_sent_first = F.min(F.when(is_from_courier(), F.col(SENT))) == F.min(SENT)
    opened_by = (
        F.when(courier_sent_first, "courier").otherwise("customer").alias("opened_by")
    )
    bucket = F.coalesce(
        *[
            F.when(F.col(DELAY_COLUMN) >= start, start)
            for start in sorted(bucket_starts, reverse=True)
        ]
    )
    opener_window = Window.partitionBy("opened_by")
    cumulative_count = F.sum("conversations").over(
        opener_window.orderBy(F.asc_nulls_last("bucket_start_seconds"))
    )
    return (
        first_replies(messages)
        .join(messages.groupBy("order_id").agg(opened_by), "order_id")
        .groupBy("opened_by", bucket.alias("bucket_start_seconds"))
        .agg(F.count("*").alias("conversations"))
        .withColumn(
            "cumulative_share",
            cumulative_count / F.sum("conversations").over(opener_window),
        )
    )


def compute_rolling_weekly_stats(replies: DataFrame) -> DataFrame:
    """Compute daily volume per city, plus volume and mean delay over a trailing window of seven calendar days."""
    daily_stats = replies.groupBy(
        "city_code", utc_date(STARTED_AT_COLUMN).alias("start_date")
    ).agg(
        F.count("*").alias("conversations"),
        F.count(DELAY_COLUMN).alias("answered"),
        F.sum(F.col(DELAY_COLUMN).cast("double")).alias("waited"),
    )
    window_7d = (
        Window.partitionBy("city_code")
        .orderBy(F.unix_date("start_date"))
        .rangeBetween(-6, 0)
    )
    return daily_stats.select(
        "city_code",
        "start_date",
        "conversations",
        F.sum("conversations").over(window_7d).alias("conversations_7d"),
        F.sum("answered").over(window_7d).alias("answered_7d"),
        F.try_divide(
            F.sum("waited").over(window_7d), F.sum("answered").over(window_7d)
        ).alias("mean_delay_7d"),
    )


def city_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversations started, conversations answered and reply delays per city and month.

    A conversation belongs to the month of its first message. The percentiles are exact.
    """
    return summarize_monthly_replies(read_city_replies(spark, data_dir))


def slowest_conversations_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten conversations per city with the longest first-reply delay for review.

    Unanswered conversations are excluded. Ties are broken by ascending order ID.
    """
    return get_slowest_replies_per_city(read_city_replies(spark, data_dir))


def response_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket conversations by reply delay to show the share that meets a service-level target.

    ``opened_by`` uses the earliest sent time, not the chat-starter flag. Unanswered chats form a final null bucket.
    """
    return compute_delay_histogram(read_valid_messages(spark, data_dir))


def rolling_city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day volume and mean reply delay per city to remove weekly seasonality.

    Returns one row per city and day on which conversations started.
    """
    return compute_rolling_weekly_stats(read_city_replies(spark, data_dir))


MONTHLY_SUMMARY_SQL = f"""
WITH {CONVERSATIONS_CTE}
SELECT * EXCLUDE (delays), delays[(answered * 50 + 99) // 100] AS p50_delay_seconds,
       delays[(answered * 90 + 99) // 100] AS p90_delay_seconds
FROM (
    SELECT city_code, date_trunc('month', start_date)::DATE AS start_month, count(*) AS conversations,
           count(delay) AS answered, avg(delay) AS mean_delay_seconds,
           list(delay ORDER BY delay NULLS LAST) AS delays
    FROM conversations GROUP BY city_code, start_month
)
"""

SLOWEST_REPLIES_PER_CITY_SQL = f"""
WITH {CONVERSATIONS_CTE}
SELECT city_code, row_number() OVER (PARTITION BY city_code ORDER BY delay DESC, order_id)::INT AS delay_rank,
       order_id, delay AS delay_seconds, started AS conversation_started_at
FROM conversations WHERE delay IS NOT NULL QUALIFY delay_rank <= 10
"""

DELAY_HISTOGRAM_SQL = f"""
WITH {VALID_CTE}, {REPLIES_CTE},
bucketed AS (
    SELECT if(bool_or(by_courier AND sent = started), 'courier', 'customer') AS opened_by,
           list_max(list_filter({list(BUCKET_STARTS)}, lambda start: start <= delay)) AS bucket_start_seconds
    FROM replies JOIN valid USING (order_id) GROUP BY order_id, delay
)
SELECT *, count(*) AS conversations,
       sum(count(*)) OVER (PARTITION BY opened_by ORDER BY bucket_start_seconds NULLS LAST)
           / sum(count(*)) OVER (PARTITION BY opened_by) AS cumulative_share
FROM bucketed GROUP BY opened_by, bucket_start_seconds
"""

ROLLING_WEEKLY_STATS_SQL = f"""
WITH {CONVERSATIONS_CTE}
SELECT DISTINCT city_code, start_date, count(*) OVER (PARTITION BY city_code, start_date) AS conversations,
       count(*) OVER week AS conversations_7d, count(delay) OVER week AS answered_7d,
       avg(delay) OVER week AS mean_delay_7d
FROM conversations
WINDOW week AS (PARTITION BY city_code ORDER BY start_date RANGE INTERVAL 6 DAYS PRECEDING)
"""
