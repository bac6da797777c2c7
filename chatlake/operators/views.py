"""Temporary views over the lake's datasets for ad hoc SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.mart import build_mart
from chatlake.operators.orders import order_cities
from chatlake.plain_sql import ORDER_CITY_CTE, VALID_CTE
from chatlake.sources.tables import read_orders

# Pre-aggregate messages to a few rows per order so that a hot order does not skew the join.
_STAGE_MIX = """
WITH order_stages AS (
    SELECT order_id, order_stage, count(*) AS messages FROM enhanced_messages GROUP BY order_id, order_stage
),
city_stages AS (
    SELECT city_code, order_stage, sum(messages) AS messages, count(*) AS conversations
    FROM order_stages LEFT JOIN order_cities USING (order_id)
    GROUP BY city_code, order_stage
)
SELECT *, messages / sum(messages) OVER (PARTITION BY city_code) AS city_share FROM city_stages
"""


def register_views(messages: DataFrame, orders: DataFrame, mart: DataFrame) -> None:
    """Register four temporary views. They are not materialized, so a query reads only the data it needs.

    * ``enhanced_messages``: valid messages with their time columns
    * ``order_records``: raw order records
    * ``order_cities``: one row per order, safe to join without fan-out
    * ``conversation_mart``: one row per conversation
    """
    messages.createOrReplaceTempView("enhanced_messages")
    orders.createOrReplaceTempView("order_records")
    order_cities(orders).createOrReplaceTempView("order_cities")
    mart.createOrReplaceTempView("conversation_mart")


def run_sql_query(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Register the views for ``data_dir`` and run a Spark SQL query against them."""
    messages = read_valid_messages(spark, data_dir)
    orders = read_orders(spark, data_dir)
    register_views(messages, orders, build_mart(messages, orders))
    return spark.sql(query)


def sql_stage_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL views for each city's distribution of messages across order stages.

    Messages with no matching order are grouped under a null city. ``city_share`` sums to 1 within a city.
    """
    return run_sql_query(spark, data_dir, _STAGE_MIX)


STAGE_MIX_SQL = f"""
WITH {VALID_CTE}, {ORDER_CITY_CTE}
SELECT city_code, order_stage, count(*) AS messages, count(DISTINCT order_id) AS conversations,
       count(*) / sum(count(*)) OVER (PARTITION BY city_code) AS city_share
FROM valid LEFT JOIN order_city USING (order_id)
GROUP BY city_code, order_stage
"""
