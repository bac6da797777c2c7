"""Suggested repairs for records that fail validation. Repairs are never auto-applied; the data must be resent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.messages import is_valid
from chatlake.functions.times import (
    epoch_seconds,
    is_iso_timestamp_with_zone,
    format_utc_timestamp,
)
from chatlake.operators.enhance import REJECTED_MESSAGES_SQL, rejects
from chatlake.operators.orders import order_cities
from chatlake.plain_sql import ORDER_CITY_CTE, epoch_seconds_sql, utc_timestamp_sql
from chatlake.sources.tables import read_chat_messages, read_cities, read_orders

_CITY_CODE_LENGTH = 3


def repair_timestamps(rejected: DataFrame) -> DataFrame:
    """Return quarantined messages made valid by normalizing their timestamp, with ``original_time`` and ``repair``.

    Handles surrounding spaces, fractional seconds, UTC offsets and epoch seconds. Timestamps without a time zone
    are ambiguous and stay in quarantine.
    """
    text = F.trim("original_time")
    is_epoch = text.rlike(r"\A[0-9]{10}\z")
    seconds = F.when(is_epoch, text.try_cast("bigint")).when(
        is_iso_timestamp_with_zone(text), epoch_seconds(text)
    )
    repair_type = (
        F.when(is_epoch, "epoch_seconds")
        .when(~text.endswith("Z"), "offset")
        .when(text.contains("."), "fraction")
        .otherwise("padding")
    )
    return (
        rejected.filter(F.col("reason") == "bad_time")
        .withColumn("original_time", F.col("message_sent_time"))
        .withColumns(
            {"message_sent_time": format_utc_timestamp(seconds), "repair": repair_type}
        )
        .filter(is_valid())
        .drop("reason")
    )


def suggest_cities(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Return order city codes that are missing from ``cities``, with a suggested match where one exists.

    Codes are matched after trimming, uppercasing and restoring leading zeros lost when a code was sent as a number.
    """
    code = F.upper(F.trim("city_code"))
    needs_zero_padding = code.rlike(r"\A[0-9]+\z") & (
        F.length(code) < _CITY_CODE_LENGTH
    )
    normalized_code = F.when(
        needs_zero_padding, F.lpad(code, _CITY_CODE_LENGTH, "0")
    ).otherwise(code)
    known_codes = cities.select(F.col("city_code").alias("suggested_code"))
    return (
        order_cities(orders)
        .filter(F.col("city_code").isNotNull())
        .groupBy("city_code")
        .agg(F.count("*").alias("order_count"))
        .join(cities, "city_code", "left_anti")
        .join(known_codes, normalized_code == F.col("suggested_code"), "left")
    )


def recover_rejected_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize unambiguous timestamps in quarantined messages so that the messages can be resent.

    ``repair`` is ``padding``, ``fraction``, ``offset`` or ``epoch_seconds``.
    """
    return repair_timestamps(rejects(read_chat_messages(spark, data_dir)))


def unlisted_city_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown city codes that would create unexpected mart partitions, with suggested corrections.

    ``suggested_code`` is null when no known city matches.
    """
    return suggest_cities(read_orders(spark, data_dir), read_cities(spark, data_dir))


REPAIRED_TIMESTAMPS_SQL = f"""
WITH pieces AS (
    SELECT * EXCLUDE (reason), trim(message_sent_time, ' ') AS text,
           regexp_extract(text, '^(.{{19}})([.][0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', ['clock', 'fraction', 'zone'])
               AS piece
    FROM ({REJECTED_MESSAGES_SQL}) WHERE reason = 'bad_time'
),
moments AS (
    SELECT *, CASE WHEN regexp_full_match(text, '[0-9]{{10}}') THEN 'epoch_seconds'
                   WHEN piece.zone <> 'Z' THEN 'offset'
                   WHEN piece.fraction <> '' THEN 'fraction' ELSE 'padding' END AS repair,
           if(piece.zone[1] = '-', -60, 60)
               * (TRY_CAST(piece.zone[2:3] AS INT) * 60 + TRY_CAST(piece.zone[5:6] AS INT)) AS ahead,
           {epoch_seconds_sql("concat(piece.clock, 'Z')")} AS on_the_clock,
           if(repair = 'epoch_seconds', text::BIGINT, on_the_clock - coalesce(ahead, 0)) AS sent
    FROM pieces
)
SELECT * EXCLUDE (text, piece, repair, ahead, on_the_clock, sent)
         REPLACE (strftime({utc_timestamp_sql("sent")}, '%Y-%m-%dT%H:%M:%SZ') AS message_sent_time),
       moments.message_sent_time AS original_time, repair
FROM moments WHERE sent IS NOT NULL
"""

SUGGESTED_CITIES_SQL = f"""
WITH {ORDER_CITY_CTE},
strays AS (
    SELECT city_code, count(*) AS order_count, upper(trim(city_code, ' ')) AS code
    FROM order_city ANTI JOIN cities USING (city_code) WHERE city_code IS NOT NULL GROUP BY city_code
)
SELECT strays.city_code, order_count, cities.city_code AS suggested_code
FROM strays LEFT JOIN cities ON cities.city_code = if(code SIMILAR TO '[0-9]{{1,2}}', lpad(code, 3, '0'), code)
"""
