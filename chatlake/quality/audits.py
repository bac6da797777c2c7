"""Data quality audits that identify the conversations, orders and messages causing incorrect counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.messages import (
    SENT,
    is_from_courier,
    is_from_customer_app,
    is_chat_starter,
)
from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.features import STARTED_AT_COLUMN
from chatlake.operators.orders import non_empty_city_code
from chatlake.plain_sql import VALID_CTE
from chatlake.schemas import MESSAGE_COLUMNS
from chatlake.sources.tables import read_orders


def reconcile(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Return conversations that an inner join of chat starter messages and orders would drop or duplicate."""
    conversations = messages.groupBy("order_id").agg(
        F.count("*").alias("messages"),
        F.count_if(is_chat_starter()).alias("starter_rows"),
    )
    order_counts = orders.groupBy("order_id").agg(F.count("*").alias("order_rows"))
    count_columns = ["starter_rows", "order_rows"]
    problem = F.when(F.least(*count_columns) == 0, "lost").when(
        F.greatest(*count_columns) > 1, "multiplied"
    )
    return (
        conversations.join(order_counts, "order_id", "left")
        .fillna(0, ["order_rows"])
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return orders with multiple records, along with the city code the mart selects for each.

    Orders are pre-aggregated by run and city, and distinct counts are computed only for duplicated orders.
    """
    return (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "run_date", non_empty_city_code().alias("city_code"))
        .count()
        .withColumn("order_rows", F.sum("count").over(Window.partitionBy("order_id")))
        .filter(F.col("order_rows") > 1)
        .groupBy("order_id", "order_rows")
        .agg(
            F.count_distinct("run_date").alias("runs"),
            F.count_distinct("city_code").alias("distinct_cities"),
            F.min("city_code").alias("chosen_city_code"),
        )
        .withColumn("is_conflict", F.col("distinct_cities") > 1)
    )


def find_start_flag_issues(messages: DataFrame) -> DataFrame:
    """Return conversations whose start flag is missing, set on multiple distinct messages, or not on the first."""
    start_times = messages.groupBy("order_id").agg(F.min(SENT).alias(STARTED_AT_COLUMN))
    starters = (
        messages.filter(is_chat_starter()).select(*MESSAGE_COLUMNS, SENT).distinct()
    )
    flags = starters.groupBy("order_id").agg(
        F.count("*").alias("starters"), F.min(SENT).alias("first_flagged_at")
    )
    problem = (
        F.when(F.col("starters") == 0, "missing")
        .when(F.col("starters") > 1, "multiple")
        .when(F.col("first_flagged_at") > F.col(STARTED_AT_COLUMN), "not_first")
    )
    return (
        start_times.join(flags, "order_id", "left")
        .fillna(0, ["starters"])
        .select(
            "order_id",
            problem.alias("problem"),
            "starters",
            STARTED_AT_COLUMN,
            "first_flagged_at",
        )
        .filter(F.col("problem").isNotNull())
    )


def find_inconsistent_messages(messages: DataFrame) -> DataFrame:
    """Return messages whose sender, recipient and app are inconsistent. Nulls do not count as mismatches."""
    sender = F.col("from_id")
    not_courier = sender != F.col("courier_id")
    not_customer = sender != F.col("customer_id")
    problem = (
        F.when(sender == F.col("to_id"), "self_message")
        .when(not_courier & not_customer, "outside_sender")
        .when(
            (is_from_courier() & not_courier) | (is_from_customer_app() & not_customer),
            "wrong_app",
        )
    )
    columns = ["order_id", "customer_id", "courier_id", "from_id", "to_id", SENT]
    return messages.select(*columns, problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def count_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Count duplicate messages per affected conversation, in total and for the courier and the customer."""
    duplicate_count = F.col("count") - 1
    return (
        messages.groupBy(*MESSAGE_COLUMNS)
        .count()
        .filter(duplicate_count > 0)
        .groupBy("order_id")
        .agg(
            F.sum(duplicate_count).alias("surplus_messages"),
            F.sum(F.when(is_from_courier(), duplicate_count).otherwise(0)).alias(
                "surplus_courier"
            ),
            F.sum(F.when(is_from_customer_app(), duplicate_count).otherwise(0)).alias(
                "surplus_customer"
            ),
        )
    )


def unmatched_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders that fail reconciliation, since dropped and duplicated rows can cancel out in the total count.

    An order is ``lost`` if it has no chat starter message or no order record, and otherwise ``multiplied`` if it
    has more than one of either.
    """
    return reconcile(read_valid_messages(spark, data_dir), read_orders(spark, data_dir))


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with multiple records and flag those with conflicting city codes.

    Null and empty codes are treated as missing. ``chosen_city_code`` is the code used in the mart.
    """
    return find_duplicate_orders(read_orders(spark, data_dir))


def starter_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conversations whose start flag does not reliably identify the first message.

    ``problem`` is ``missing``, ``multiple`` or ``not_first``. Flagged messages are deduplicated before counting.
    """
    return find_start_flag_issues(read_valid_messages(spark, data_dir))


def participant_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List messages with inconsistent participant IDs or sender app, which distort response times and counts.

    Covers messages that are self-addressed, sent by a non-participant, or sent from the other participant's app.
    """
    return find_inconsistent_messages(read_valid_messages(spark, data_dir))


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much redelivered messages inflate the mart's message counts.

    Returns one row per affected order with total, courier and customer duplicate counts, excluding first occurrences.
    """
    return count_duplicate_messages(read_valid_messages(spark, data_dir))


RECONCILIATION_SQL = f"""
WITH {VALID_CTE}
SELECT *, if(starter_rows * order_rows = 0, 'lost', 'multiplied') AS problem
FROM (
    SELECT order_id, count(*) AS messages, count(*) FILTER (chat_started_by_message) AS starter_rows,
           (SELECT count(*) FROM delivery_orders record WHERE record.order_id = valid.order_id) AS order_rows
    FROM valid GROUP BY order_id
)
WHERE starter_rows * order_rows <> 1
"""

DUPLICATE_ORDERS_SQL = """
SELECT order_id, count(*) AS order_rows, count(DISTINCT run_date) AS runs,
       count(DISTINCT nullif(city_code, '')) AS distinct_cities,
       min(nullif(city_code, '')) AS chosen_city_code, distinct_cities > 1 AS is_conflict
FROM delivery_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

START_FLAG_ISSUES_SQL = f"""
WITH {VALID_CTE},
flags AS (
    SELECT order_id, count(*) FILTER (chat_started_by_message) AS starters,
           min(sent) AS conversation_started_at, min(sent) FILTER (chat_started_by_message) AS first_flagged_at
    FROM (SELECT DISTINCT * EXCLUDE (run_date) FROM valid) GROUP BY order_id
)
SELECT order_id,
       CASE WHEN starters = 0 THEN 'missing' WHEN starters > 1 THEN 'multiple'
            WHEN first_flagged_at > conversation_started_at THEN 'not_first' END AS problem,
       starters, conversation_started_at, first_flagged_at
FROM flags WHERE problem IS NOT NULL
"""

INCONSISTENT_MESSAGES_SQL = f"""
WITH {VALID_CTE}
SELECT order_id, customer_id, courier_id, from_id, to_id, sent AS message_sent_timestamp,
       CASE WHEN from_id = to_id THEN 'self_message'
            WHEN from_id NOT IN (customer_id, courier_id) THEN 'outside_sender'
            WHEN by_courier AND from_id <> courier_id THEN 'wrong_app'
            WHEN sender_app_type = 'Customer iOS' AND from_id <> customer_id THEN 'wrong_app' END AS problem
FROM valid WHERE problem IS NOT NULL
"""

DUPLICATE_MESSAGE_COUNTS_SQL = f"""
WITH {VALID_CTE},
deliveries AS (SELECT * EXCLUDE (run_date) FROM valid)
SELECT order_id, count(*) AS surplus_messages, count(*) FILTER (by_courier) AS surplus_courier,
       count(*) FILTER (sender_app_type = 'Customer iOS') AS surplus_customer
FROM (SELECT * FROM deliveries EXCEPT ALL SELECT DISTINCT * FROM deliveries) GROUP BY order_id
"""
