"""Build live streaming jobs over a data folder in which each table is a subfolder that receives new Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from chatlake.sources.tables import BATCH_BYTES, read_table_stream
from chatlake.streaming.conversations import CityHourlyCounts, LiveMart
from chatlake.streaming.couriers import CourierSessions, UnansweredAlerts
from chatlake.streaming.feed import FeedDeduplication, FeedIngest, FeedQuality
from chatlake.streaming.job import StreamJob
from chatlake.streaming.matching import OrderMatcher

# Maps each job name to its class and streaming source tables.
LIVE_JOBS = {
    "feed-ingest": (FeedIngest, ["message_feed"]),
    "feed-dedupe": (FeedDeduplication, ["message_feed"]),
    "feed-quality": (FeedQuality, ["message_feed"]),
    "mart": (LiveMart, ["chat_messages", "delivery_orders"]),
    "city-counts": (CityHourlyCounts, ["chat_messages", "delivery_orders"]),
    "unanswered": (UnansweredAlerts, ["chat_messages"]),
    "courier-sessions": (CourierSessions, ["chat_messages"]),
    "match-orders": (OrderMatcher, ["chat_messages", "delivery_orders"]),
}


def build_live_job(
    spark: SparkSession,
    job_name: str,
    data_dir: str,
    job_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> tuple[StreamJob, list[DataFrame]]:
    """Return the named job and its input streams. The job stores its state and tables in ``job_dir``."""
    job_class, source_tables = LIVE_JOBS[job_name]
    return job_class(spark, job_dir), [
        read_table_stream(spark, data_dir, table, batch_bytes)
        for table in source_tables
    ]
