"""City lookup for orders, which may have duplicate records with conflicting city codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def non_empty_city_code() -> Column:
    """Return ``city_code`` with empty strings converted to null."""
    return F.nullif(F.col("city_code"), F.lit(""))


def order_cities(orders: DataFrame, per_run: bool = False) -> DataFrame:
    """Return one row per order with its smallest non-empty ``city_code``, to avoid join fan-out."""
    keys = conversation_key(per_run)
    return (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy(*keys)
        .agg(F.min(non_empty_city_code()).alias("city_code"))
    )


def with_city(conversations: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``city_code`` to rows that are already reduced to few per order; null for an unknown order."""
    return conversations.join(order_cities(orders), "order_id", "left")


def conversation_key(per_run: bool = False) -> list[str]:
    """Return the conversation key columns: ``order_id``, plus ``run_date`` if ``per_run`` is set."""
    return ["order_id", "run_date"] if per_run else ["order_id"]
