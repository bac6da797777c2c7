"""File-level lineage from each row of a run's mart to its source files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT, is_chat_starter
from chatlake.operators.enhance import enhance
from chatlake.operators.orders import non_empty_city_code
from chatlake.plans.landing import delivered_name
from chatlake.plans.monthly import RUN_CLAUSES, across_runs, backfill_archive
from chatlake.plans.run import Run
from chatlake.scaling.skew import salted_join
from chatlake.sources.json_files import records_of
from chatlake.storage.workspace import job_folder, materialize

_SCHEMA = (
    "order_id bigint, file_id bigint, file_name string, dataset string, records bigint, "
    "gave_opener boolean, gave_last_message boolean, gave_city boolean"
)


def trace_run(run: Run) -> DataFrame:
    """Return one row per mart row and source file of its messages or orders, flagging the values the file supplied."""
    messages = enhance(records_of(run.read("messages"))).withColumn(
        "dataset", F.lit("messages")
    )
    orders = records_of(run.read("orders")).withColumn("dataset", F.lit("orders"))
    file_stats = (
        messages.unionByName(orders, allowMissingColumns=True)
        .groupBy("order_id", "dataset", F.col("file_name").alias("name"))
        .agg(
            F.count("*").alias("records"),
            F.min(F.when(is_chat_starter(), F.col(SENT))).alias("flagged_at"),
            F.max(SENT).alias("latest"),
            F.min(non_empty_city_code()).alias("city"),
        )
    )
    file_stats = materialize(file_stats, "contributions")
    chat_starts = file_stats.groupBy("order_id").agg(
        F.min("flagged_at").alias("opened_at")
    )
    mart_values = (
        run.read("mart")
        .select("order_id", "last_message_time", "city_code")
        .join(chat_starts, "order_id")
    )
    files = run.read("landed").withColumn("name", delivered_name(F.col("file_path")))
    flag_conditions = {
        "gave_opener": F.col("flagged_at") == F.col("opened_at"),
        "gave_last_message": F.col("latest") == F.col("last_message_time"),
        "gave_city": F.col("city") == F.col("city_code"),
    }
    lineage = salted_join(
        salted_join(file_stats, files, ["name", "dataset"]), mart_values, ["order_id"]
    )
    flag_columns = [
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in flag_conditions.items()
    ]
    return lineage.select(
        "order_id", "file_id", "file_name", "dataset", "records", *flag_columns
    )


def conversation_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill every archived month and trace each mart row to its source files, to help debug metrics.

    Lineage is stored with each run. If files tie for the chat-start message, last message or city, all are flagged.
    """
    runs = backfill_archive(
        spark, data_dir, f"{job_folder(spark, 'monthly', output_dir)}/lake"
    )
    return across_runs(
        spark, runs, lambda run: run.store("lineage", partial(trace_run, run)), _SCHEMA
    )


LINEAGE_SQL = f"""
WITH {RUN_CLAUSES},
marked(run_date, order_id, file_id, opens, ends, locates) AS (
    SELECT run_date, order_id, file_id,
           chat_started_by_message
               AND sent = min(sent) FILTER (chat_started_by_message) OVER (PARTITION BY run_date, order_id),
           sent = last_message_time, false
    FROM valid JOIN mart USING (run_date, order_id)
    UNION ALL SELECT run_date, order_id, file_id, false, false, file_orders.city_code = mart.city_code
    FROM file_orders JOIN mart USING (run_date, order_id)
)
SELECT run_date, order_id, file_id, file_name, dataset, count(*) AS records, bool_or(opens IS TRUE) AS gave_opener,
       bool_or(ends) AS gave_last_message, bool_or(locates IS TRUE) AS gave_city
FROM marked JOIN input_files USING (run_date, file_id) GROUP BY ALL
"""
