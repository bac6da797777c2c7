"""City-level order and chat metrics for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT, STAGES
from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.features import (
    LAST_STAGE_COLUMN,
    last_stage_sort_key,
    first_sender_sort_key,
)
from chatlake.operators.mart import MART_SQL
from chatlake.operators.orders import order_cities, with_city
from chatlake.plain_sql import ORDER_CITY_CTE, VALID_CTE
from chatlake.scaling.ranks import histogram_median, value_histogram
from chatlake.scaling.skew import HotKeys
from chatlake.sources.tables import find_hot_orders, read_cities, read_orders


def build_conversation_cube(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate the mart's conversations into a cube over city, first sender and last stage.

    ``grouping_level`` is a bitmask of the rolled-up dimensions: 4 for city, 2 for first sender, 1 for last stage.
    """
    dimensions = ["city_code", "first_message_by", LAST_STAGE_COLUMN]
    conversations = messages.groupBy("order_id").agg(
        F.min(first_sender_sort_key())["side"].alias("first_message_by"),
        F.min(last_stage_sort_key())["stage"].alias(LAST_STAGE_COLUMN),
        F.count("*").alias("messages"),
        (F.min("from_id") < F.max("from_id")).alias("answered"),
    )
    # Pre-aggregate so the cube does not expand every conversation into eight grouping sets.
    base_aggregates = (
        conversations.filter(F.col("first_message_by").isNotNull())
        .join(order_cities(orders), "order_id")
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("conversations"),
            F.sum("messages").alias("messages"),
            F.count_if("answered").alias("answered"),
        )
    )
    measures = ["conversations", "messages", "answered"]
    grouping_level = F.grouping_id().cast("int").alias("grouping_level")
    cube = base_aggregates.cube(*dimensions).agg(
        grouping_level, *[F.sum(name).alias(name) for name in measures]
    )
    return cube.select("grouping_level", *dimensions, *measures)


def compute_contact_rates(
    messages: DataFrame, orders: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute the share of orders with a chat for every city code in ``cities`` or ``orders``."""
    city_counts = (
        order_cities(orders)
        .join(messages.groupBy("order_id").count(), "order_id", "left")
        .groupBy("city_code")
        .agg(
            F.count("*").alias("order_count"),
            F.count("count").alias("orders_with_chat"),
            F.sum("count").alias("messages"),
        )
    )
    return (
        cities.select("city_code", "city_name")
        .join(city_counts, "city_code", "full")
        .fillna(0, ["order_count", "orders_with_chat", "messages"])
        .withColumn("contact_rate", F.try_divide("orders_with_chat", "order_count"))
    )


def compute_stage_funnel(
    messages: DataFrame, orders: DataFrame, hot_orders: HotKeys
) -> DataFrame:
    """Count the chats per city that reach each of the three stages in order, with the median time to complete."""

    def compute_next_step(
        previous_step: DataFrame, stage: str, previous_col: str, output_col: str
    ) -> DataFrame:
        stage_messages = messages.filter(F.col("order_stage") == stage).select(
            "order_id", SENT
        )
        in_sequence = hot_orders.join(
            stage_messages, previous_step, ["order_id"]
        ).filter(F.col(SENT) >= F.col(previous_col))
        return in_sequence.groupBy("order_id").agg(F.min(SENT).alias(output_col))

    picking_up, delivering, delivered = STAGES
    first_pickup_at = F.min(F.when(F.col("order_stage") == picking_up, F.col(SENT)))
    step_one = messages.groupBy("order_id").agg(first_pickup_at.alias("picking_up"))
    step_two = compute_next_step(
        step_one, delivering, previous_col="picking_up", output_col="delivering"
    )
    step_three = compute_next_step(
        step_two, delivered, previous_col="delivering", output_col="delivered"
    )
    funnel = step_one.join(step_two, "order_id", "left").join(
        step_three, "order_id", "left"
    )
    funnel = with_city(funnel, orders).withColumn(
        "seconds", F.col("delivered") - F.col("picking_up")
    )

    metric_columns = {
        "conversations": "order_id",
        "reached_picking_up": "picking_up",
        "reached_delivering": "delivering",
        "reached_delivered": "delivered",
    }
    count_exprs = [
        F.count(column).alias(name) for name, column in metric_columns.items()
    ]
    return (
        value_histogram(funnel, ["city_code"], "seconds", *count_exprs)
        .groupBy("city_code")
        .agg(
            *[F.sum(name).alias(name) for name in metric_columns],
            histogram_median("seconds").alias("median_seconds"),
        )
    )


def conversation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the mart's totals for every combination of city, first sender and last stage, for dashboards.

    Rolled-up dimensions are null; ``grouping_level`` distinguishes them from nulls in the data.
    """
    return build_conversation_cube(
        read_valid_messages(spark, data_dir), read_orders(spark, data_dir)
    )


def contact_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of orders with a chat per city; a high rate suggests delivery problems.

    Cities without orders and codes missing from the cities table are included. Messages for unknown orders are ignored.
    """
    messages = read_valid_messages(spark, data_dir)
    return compute_contact_rates(
        messages, read_orders(spark, data_dir), read_cities(spark, data_dir)
    )


def stage_funnel_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chats per city that reach the picking-up, delivering and delivered stages in that order.

    ``median_seconds`` is the median time from the first funnel step to the third.
    """
    messages = read_valid_messages(spark, data_dir)
    return compute_stage_funnel(
        messages, read_orders(spark, data_dir), find_hot_orders(spark, data_dir)
    )


CONVERSATION_CUBE_SQL = f"""
WITH {VALID_CTE},
sizes AS (SELECT order_id, count(*) AS size, count(DISTINCT from_id) AS senders FROM valid GROUP BY order_id)
SELECT grouping(city_code, first_message_by, last_message_order_stage)::INT AS grouping_level,
       city_code, first_message_by, last_message_order_stage,
       count(*) AS conversations, sum(size)::BIGINT AS messages, count(*) FILTER (senders > 1) AS answered
FROM ({MART_SQL}) JOIN sizes USING (order_id)
GROUP BY CUBE (city_code, first_message_by, last_message_order_stage)
HAVING count(*) > 0
"""

CONTACT_RATES_SQL = f"""
WITH {VALID_CTE}, {ORDER_CITY_CTE}
SELECT city_code, city_name, count(DISTINCT order_city.order_id) AS order_count,
       count(DISTINCT valid.order_id) AS orders_with_chat, count(valid.order_id) AS messages,
       orders_with_chat / nullif(order_count, 0) AS contact_rate
FROM order_city LEFT JOIN valid ON valid.order_id = order_city.order_id FULL JOIN cities USING (city_code)
GROUP BY city_code, city_name
"""

STAGE_FUNNEL_SQL = f"""
WITH {VALID_CTE}, {ORDER_CITY_CTE},
one AS (SELECT order_id, min(sent) FILTER (order_stage = 'PICKING_UP') AS step_one FROM valid GROUP BY order_id),
two AS (
    SELECT *, (SELECT min(sent) FROM valid
               WHERE order_id = one.order_id AND order_stage = 'DELIVERING' AND sent >= step_one) AS step_two
    FROM one
),
three AS (
    SELECT *, (SELECT min(sent) FROM valid
               WHERE order_id = two.order_id AND order_stage = 'DELIVERED' AND sent >= step_two) AS step_three
    FROM two
)
SELECT city_code, count(*) AS conversations, count(step_one) AS reached_picking_up,
       count(step_two) AS reached_delivering, count(step_three) AS reached_delivered,
       median(step_three - step_one)::DOUBLE AS median_seconds
FROM three LEFT JOIN order_city USING (order_id) GROUP BY city_code
"""
