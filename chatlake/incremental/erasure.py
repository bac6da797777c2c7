"""Erase the stored messages of long-inactive customers and recompute the affected aggregates.

No file may retain an erased message, so these tables are overwritten in place and keep no old versions.
Replacement data is staged and journaled first, so an interruption at any point causes no data loss.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT
from chatlake.functions.times import utc_midnight_seconds
from chatlake.operators.enhance import YEAR_MONTH, read_period, read_valid_messages
from chatlake.operators.features import STARTED_AT_COLUMN, aggregates
from chatlake.plain_sql import VALID_CTE
from chatlake.scaling.skew import HotKeys, broadcast_if_small
from chatlake.session import run_concurrently
from chatlake.storage.datasets import write_parquet
from chatlake.storage.journal import Journal
from chatlake.storage.workspace import Scratch, job_folder

INACTIVE_SINCE = date(2024, 1, 1)

_ACCOUNT_COLUMNS = ("customer_id", "from_id", "to_id")


class ErasableTables:
    """Enhanced ``messages`` partitioned by year and month, and their per-order ``aggregates``, in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = Journal(spark, f"{folder}/_erasures")

    def create(self, messages: DataFrame) -> None:
        """Write the messages and their aggregates, unless the tables already exist."""
        if not self._journal.state():
            stored_messages = write_parquet(
                messages, f"{self.folder}/messages", YEAR_MONTH
            )
            write_parquet(aggregates(stored_messages), f"{self.folder}/aggregates")
            self._journal.put({"inactive_since": None})

    def messages(self) -> DataFrame:
        """Read the messages table."""
        return read_period(self.spark, f"{self.folder}/messages")

    def aggregates(self) -> DataFrame:
        """Read the aggregates table."""
        return self.spark.read.parquet(f"{self.folder}/aggregates")

    def erase(self, inactive_since: date) -> DataFrame:
        """Erase messages referencing customers with no messages since the cutoff; return ``erased_messages`` per order.

        Any interrupted erasure is completed first. Repeating the latest erasure is a no-op.
        """
        self._apply_staged()
        if self._journal.state()["inactive_since"] != str(inactive_since):
            self._journal.put(
                {
                    "inactive_since": str(inactive_since),
                    "staged_months": self._stage(inactive_since),
                }
            )
            self._apply_staged()
        return self.spark.read.parquet(f"{self.folder}/erased")

    def _stage(self, inactive_since: date) -> list[list[int]]:
        """Stage the retained messages of affected months and the recomputed aggregates; return those months."""
        scratch = Scratch(self.spark)
        flagged = self.messages().withColumn("is_erased", F.lit(False))
        customers = flagged.groupBy(F.col("customer_id").alias("account")).agg(
            F.max(SENT).alias("last_seen")
        )
        inactive_accounts = customers.filter(
            F.col("last_seen") < utc_midnight_seconds(inactive_since)
        ).select("account")
        inactive_accounts = broadcast_if_small(
            scratch.keep(inactive_accounts, "inactive")
        )
        for join_key in _ACCOUNT_COLUMNS:
            account_lookup = inactive_accounts.withColumn(join_key, F.col("account"))
            flagged = HotKeys.of(self.messages(), join_key).join(
                flagged, account_lookup, [join_key], "left"
            )
            flagged = flagged.withColumn(
                "is_erased", F.col("is_erased") | F.col("account").isNotNull()
            ).drop("account")

        monthly_counts = scratch.keep(
            flagged.filter("is_erased").groupBy("order_id", *YEAR_MONTH).count(),
            "touched",
        )
        months = sorted(
            map(list, monthly_counts.select(*YEAR_MONTH).distinct().collect())
        )
        erased_counts = monthly_counts.groupBy("order_id").agg(
            F.sum("count").alias("erased_messages")
        )
        affected_orders = broadcast_if_small(
            write_parquet(erased_counts, f"{self.folder}/erased").select("order_id")
        )
        retained_messages = flagged.filter(~F.col("is_erased")).drop("is_erased")
        partition_filter = (F.col("year") * 12 + F.col("month")).isin(
            [year * 12 + month for year, month in months]
        )
        write_parquet(
            retained_messages.filter(partition_filter),
            f"{self.folder}/staged/messages",
            YEAR_MONTH,
        )
        recomputed_aggregates = aggregates(
            retained_messages.join(affected_orders, "order_id", "left_semi")
        )
        unchanged_aggregates = self.aggregates().join(
            affected_orders, "order_id", "left_anti"
        )
        write_parquet(
            unchanged_aggregates.unionByName(recomputed_aggregates),
            f"{self.folder}/staged/aggregates",
        )
        scratch.release_all()
        return months

    def _apply_staged(self) -> None:
        state = self._journal.state()
        if not state.get("staged_months"):
            return
        replacements = {
            "aggregates": self.spark.read.parquet(f"{self.folder}/staged/aggregates")
        }
        for year, month in state["staged_months"]:
            retained_messages = read_period(
                self.spark, f"{self.folder}/staged/messages", year, month
            )
            replacements[f"messages/year={year}/month={month}"] = (
                retained_messages.drop(*YEAR_MONTH)
            )
        write_tasks = [
            partial(write_parquet, df, f"{self.folder}/{subpath}")
            for subpath, df in replacements.items()
        ]
        run_concurrently(self.spark, write_tasks)
        self._journal.put({"inactive_since": state["inactive_since"]})


def erase_inactive_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inactive_since: date = INACTIVE_SINCE,
) -> DataFrame:
    """Store the messages, then erase those referencing customers with no messages since a cutoff date.

    Returns one row per conversation, with the erased message count and the stored aggregates of the retained messages.
    """
    tables = ErasableTables(spark, job_folder(spark, "erasure", output_dir))
    tables.create(read_valid_messages(spark, data_dir))
    erased_counts = tables.erase(inactive_since)
    retained_counts = (
        tables.messages().groupBy("order_id").agg(F.count("*").alias("kept_messages"))
    )
    count_columns = [
        "erased_messages",
        "kept_messages",
        "num_messages_courier",
        "num_messages_customer",
    ]
    summary = erased_counts.join(
        retained_counts.join(tables.aggregates(), "order_id"), "order_id", "full"
    )
    return summary.fillna(0, count_columns).select(
        "order_id", *count_columns, STARTED_AT_COLUMN, "last_message_time"
    )


ERASURE_SQL = f"""
WITH {VALID_CTE},
inactive AS (SELECT customer_id FROM valid GROUP BY ALL HAVING max(sent) < {utc_midnight_seconds(INACTIVE_SINCE)})
SELECT order_id, count(*) FILTER (NOT kept) AS erased_messages, count(*) FILTER (kept) AS kept_messages,
       count(*) FILTER (kept AND by_courier) AS num_messages_courier,
       count(*) FILTER (kept AND sender_app_type = 'Customer iOS') AS num_messages_customer,
       min(sent) FILTER (kept) AS conversation_started_at, max(sent) FILTER (kept) AS last_message_time
FROM (
    SELECT *, (customer_id IN (FROM inactive) OR from_id IN (FROM inactive) OR to_id IN (FROM inactive))
              IS NOT TRUE AS kept
    FROM valid
)
GROUP BY order_id
"""
