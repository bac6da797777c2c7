"""The conversation mart: one row per conversation with city, first sender, counts, response delay and last stage."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.types import StructType

from chatlake.functions.messages import CUSTOMER_APPS, SENT
from chatlake.operators import features
from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.orders import (
    conversation_key,
    non_empty_city_code,
    order_cities,
)
from chatlake.plain_sql import VALID_CTE
from chatlake.scaling.skew import repeat_rows
from chatlake.session import run_concurrently
from chatlake.sources.tables import read_orders
from chatlake.storage.datasets import read_csv, read_parquet, write_csv, write_parquet
from chatlake.storage.workspace import job_folder

# Mart column names and types, in output order.
MART_COLUMNS = {
    "order_id": "bigint",
    "city_code": "string",
    "first_courier_message": "bigint",
    "first_customer_message": "bigint",
    "num_messages_courier": "bigint",
    "num_messages_customer": "bigint",
    "first_message_by": "string",
    "conversation_started_at": "bigint",
    "first_responsetime_delay_seconds": "bigint",
    "last_message_time": "bigint",
    "last_message_order_stage": "string",
}
MART_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in MART_COLUMNS.items())

# Escaping can triple a partition value's length, and directory names are limited to 255 bytes.
# Spark writes null values to the Hive default partition.
_MAX_PARTITION_VALUE_BYTES = 80
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def summarize_conversations(
    messages: DataFrame,
    customer_apps: Sequence[str] = CUSTOMER_APPS,
    per_run: bool = False,
) -> DataFrame:
    """Compute the per-conversation aggregates for the mart and the feature datasets in a single pass.

    Messages are aggregated by sender, then by conversation. The first response is the second sender's first message,
    so only the first two senders are retained and the aggregation buffer stays small regardless of sender count.
    """
    keys = conversation_key(per_run)
    first_message_times = F.col("first_two.joined_at")
    sender_stats = messages.groupBy(*keys, "from_id").agg(
        *features.side_aggregates(customer_apps),
        F.count("*").alias("messages"),
        F.min(SENT).alias("joined_at"),
        F.max(SENT).alias("last_message_time"),
        F.max("order_stage").alias("greatest_stage"),
        F.min(features.first_sender_sort_key()).alias("starter"),
        F.min(features.last_stage_sort_key()).alias("ending"),
    )
    columns_by_agg = {
        F.min: ["first_courier_message", "first_customer_message", "starter", "ending"],
        F.sum: ["num_messages_courier", "num_messages_customer", "messages"],
        F.max: ["last_message_time", "greatest_stage"],
    }
    conversations = sender_stats.groupBy(*keys).agg(
        *[
            agg_func(name).alias(name)
            for agg_func, names in columns_by_agg.items()
            for name in names
        ],
        InternalFunction.collect_top_k(
            F.struct("joined_at", "from_id"), 2, reverse=True
        ).alias("first_two"),
    )
    derived_columns = {
        features.STARTED_AT_COLUMN: F.get(first_message_times, 0),
        "first_from_id": F.get("first_two.from_id", 0),
        features.DELAY_COLUMN: F.get(first_message_times, 1)
        - F.get(first_message_times, 0),
    }
    return conversations.withColumns(derived_columns).drop("first_two")


def feature_datasets(summaries: DataFrame) -> dict[str, DataFrame]:
    """Project the summaries into the ``features`` datasets that have one row per conversation."""
    side_columns = [
        "first_courier_message",
        "first_customer_message",
        "num_messages_courier",
        "num_messages_customer",
    ]
    max_stage = F.col("greatest_stage").alias(features.LAST_STAGE_COLUMN)
    return {
        "delays": summaries.select("order_id", features.DELAY_COLUMN),
        "last_stage": summaries.select(
            "order_id", F.col("ending.stage").alias(features.LAST_STAGE_COLUMN)
        ),
        "aggregates": summaries.select(
            "order_id",
            *side_columns,
            features.STARTED_AT_COLUMN,
            "last_message_time",
            max_stage,
        ),
    }


def opened_conversations(summaries: DataFrame) -> DataFrame:
    """Filter to summaries with a chat-start message and add the first sender side and last stage as columns."""
    return summaries.filter(F.col("starter").isNotNull()).withColumns(
        {
            "first_message_by": F.col("starter.side"),
            features.LAST_STAGE_COLUMN: F.col("ending.stage"),
        }
    )


def build_mart(
    messages: DataFrame,
    orders: DataFrame,
    customer_apps: Sequence[str] = CUSTOMER_APPS,
    per_run: bool = False,
) -> DataFrame:
    """Build the mart, with one row per order that has an order record and a chat-start message.

    With ``per_run``, each run date is aggregated separately and ``run_date`` is added as the first column.
    """
    return build_mart_from_summaries(
        summarize_conversations(messages, customer_apps, per_run), orders, per_run
    )


def build_mart_from_summaries(
    summaries: DataFrame, orders: DataFrame, per_run: bool = False
) -> DataFrame:
    """Build the same rows as ``build_mart`` from precomputed conversation summaries."""
    mart = opened_conversations(summaries).join(
        order_cities(orders, per_run), conversation_key(per_run)
    )
    return mart.select(*(["run_date"] if per_run else []), *MART_COLUMNS)


def write_mart(mart: DataFrame, path: str) -> DataFrame:
    """Overwrite the mart's Parquet output, partitioned by city, and read it back.

    A city code that is not a valid partition value is hashed, with the original kept in ``exact_city_code``.
    """
    code = F.col("city_code")
    needs_hashing = (F.octet_length(code) > _MAX_PARTITION_VALUE_BYTES) | (
        code == _NULL_PARTITION
    )
    exact_code = F.when(needs_hashing, code)
    encoded = mart.withColumns(
        {
            "city_code": F.coalesce(F.sha2(exact_code, 256), code),
            "exact_city_code": exact_code,
        }
    )
    write_parquet(encoded, path, ["city_code"])
    return read_mart(mart.sparkSession, path, mart.schema)


def read_mart(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a mart written by ``write_mart``, restoring any hashed city codes."""
    stored = read_parquet(
        spark, path, StructType([*schema]).add("exact_city_code", "string")
    )
    return stored.withColumn(
        "city_code", F.coalesce("exact_city_code", "city_code")
    ).drop("exact_city_code")


def join_features(
    first_senders: DataFrame,
    delays: DataFrame,
    last_stages: DataFrame,
    aggregates: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Return the mart columns for every matching pair of chat-start message and order record.

    Unlike ``build_mart``, this preserves duplicate chat-start flags and order records. Identical rows are counted
    before the join and expanded after it, which spreads the fan-out of a heavily duplicated order across tasks.
    """
    starter_counts = first_senders.groupBy("order_id", "first_message_by").agg(
        F.count("*").alias("starters")
    )
    order_counts = orders.groupBy(
        "order_id", non_empty_city_code().alias("city_code")
    ).agg(F.count("*").alias("records"))
    joined = _join_to_aggregates(
        aggregates, delays, last_stages, starter_counts, order_counts
    )
    with_counts = joined.select(
        *MART_COLUMNS, (F.col("starters") * F.col("records")).alias("copies")
    )
    return repeat_rows(with_counts, "copies").select(*MART_COLUMNS)


def conversation_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the conversation mart once and write it as Parquet partitioned by city and as CSV.

    Returns one row per order that has an order record and a chat-start message, across all runs.
    """
    job_dir = job_folder(spark, "mart", output_dir)
    mart = build_mart(
        read_valid_messages(spark, data_dir), read_orders(spark, data_dir)
    )
    stored = write_mart(mart, f"{job_dir}/mart")
    write_csv(stored, f"{job_dir}/mart.csv")
    return stored


def export_mart_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the conversation mart as CSV only and return the data read back from those files."""
    path = f"{job_folder(spark, 'mart', output_dir)}/mart.csv"
    mart = build_mart(
        read_valid_messages(spark, data_dir), read_orders(spark, data_dir)
    )
    write_csv(mart, path)
    return read_csv(spark, path, mart.schema)


def join_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four feature datasets and join them to the order records without deduplicating.

    An order with two chat-start messages and two order records produces four rows, whereas the mart has one.
    """
    job_dir = job_folder(spark, "features", output_dir)
    messages = read_valid_messages(spark, data_dir)
    datasets = {
        "first_senders": features.first_sender_sides(messages),
        "delays": features.response_delays(messages),
        "last_stage": features.last_stages(messages),
        "aggregates": features.aggregates(messages),
    }
    write_tasks = [
        partial(write_parquet, df, f"{job_dir}/{name}") for name, df in datasets.items()
    ]
    return join_features(
        *run_concurrently(spark, write_tasks), read_orders(spark, data_dir)
    )


def _join_to_aggregates(aggregates: DataFrame, *dfs: DataFrame) -> DataFrame:
    joined = aggregates.drop(features.LAST_STAGE_COLUMN)
    for df in dfs:
        joined = joined.join(df, "order_id")
    return joined


def mart_cte(key: str, orders_table: str = "delivery_orders") -> str:
    """Return the reference SQL CTE ``mart``, which aggregates ``valid`` by the ``key`` columns."""
    return f"""mart AS (
    SELECT {key}, city_code,
           min(sent) FILTER (by_courier) AS first_courier_message,
           min(sent) FILTER (sender_app_type = 'Customer iOS') AS first_customer_message,
           count(*) FILTER (by_courier) AS num_messages_courier,
           count(*) FILTER (sender_app_type = 'Customer iOS') AS num_messages_customer,
           first(if(by_courier, 'courier', 'customer') ORDER BY sent, by_courier DESC)
               FILTER (chat_started_by_message) AS first_message_by,
           min(sent) AS conversation_started_at,
           min(sent) FILTER (from_id <> opener) - min(sent) AS first_responsetime_delay_seconds,
           max(sent) AS last_message_time,
           first(order_stage ORDER BY sent DESC, order_stage NULLS LAST) AS last_message_order_stage
    FROM (SELECT *, first(from_id) OVER (PARTITION BY {key} ORDER BY sent, from_id) AS opener FROM valid)
    JOIN (SELECT {key}, min(nullif(city_code, '')) AS city_code FROM {orders_table} GROUP BY ALL) USING ({key})
    GROUP BY {key}, city_code
    HAVING bool_or(chat_started_by_message)
)"""


MART_SQL = f"WITH {VALID_CTE}, {mart_cte('order_id')} SELECT * FROM mart"

JOINED_FEATURES_SQL = f"""
SELECT mart.* REPLACE (nullif(record.city_code, '') AS city_code, starter.first_message_by AS first_message_by)
FROM ({MART_SQL}) mart
JOIN ({features.FIRST_SENDERS_SQL}) starter USING (order_id)
JOIN delivery_orders record USING (order_id)
"""
