"""Repair a monthly run from its landed files: deduplicate files, add late-arriving orders and reprocess."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.catalog.tree import catalog_folder
from chatlake.plans.landing import Delivery, land_files, restore_delivery
from chatlake.plans.monthly import (
    RUN_CLAUSES,
    across_runs,
    backfill_archive,
    process_landed,
)
from chatlake.plans.run import Run
from chatlake.quality.checks import passes
from chatlake.schemas import ORDER_FIELDS
from chatlake.sources.json_files import records_of
from chatlake.storage.workspace import job_folder, materialize

ORDERS_PER_FILE = 50_000

_COUNTS = ["num_messages_courier", "num_messages_customer"]
_BEFORE_COLUMNS = ["courier_before", "customer_before"]
_CHANGES_SCHEMA = ", ".join(
    [
        "order_id bigint, change_type string",
        *[f"{name} bigint" for name in _BEFORE_COLUMNS + _COUNTS],
    ]
)


def find_late_orders(run: Run, orders: DataFrame) -> DataFrame:
    """Return order records from later runs for conversations that have no order record in this run."""
    conversations = run.read("aggregates").select("order_id")
    unmatched = conversations.join(
        records_of(run.read("orders")).select("order_id").distinct(),
        "order_id",
        "left_anti",
    )
    return orders.filter(F.col("run_date") > run.run_date).join(
        unmatched, "order_id", "left_semi"
    )


def repair_delivery(delivery: Delivery, late_orders: DataFrame) -> Delivery:
    """Deduplicate files by checksum and append the distinct late order records as new files of bounded size."""
    first_file = F.min(F.struct("file_name", "file_id", "is_lines", "source")).alias(
        "file"
    )
    unique_files = (
        delivery.files.groupBy("dataset", "sha256")
        .agg(first_file)
        .select("dataset", "file.*")
    )
    record = F.struct(
        *[F.col(field.column).alias(field.json_name) for field in ORDER_FIELDS]
    ).alias("record")
    records = materialize(late_orders.select(record).distinct(), "late-orders")
    bucket = F.pmod(F.xxhash64("record"), F.lit(records.count() // ORDERS_PER_FILE + 1))
    late_order_files = (
        records.groupBy(bucket)
        .agg(
            F.to_json(F.sort_array(F.collect_list("record")))
            .cast("binary")
            .alias("content")
        )
        .select(
            F.lit("orders").alias("dataset"),
            F.format_string("late_orders_%s.json", F.sha1("content")).alias(
                "file_name"
            ),
            "content",
        )
    )
    return delivery._replace(
        files=unique_files.unionByName(late_order_files, allowMissingColumns=True)
    )


def repair_and_rerun(
    run: Run, orders: DataFrame, work_dir: str, catalog_dir: str
) -> DataFrame:
    """Restore the run's files to ``work_dir``, repair and reprocess them, and return the changed mart rows.

    ``orders`` holds the records of all runs, stored outside the run's directory. Failed quality checks are logged.
    """
    before = materialize(
        run.read("mart")
        .select("order_id", *_COUNTS)
        .toDF("order_id", *_BEFORE_COLUMNS),
        "mart-before",
    )
    land_files(
        run,
        repair_delivery(restore_delivery(run, work_dir), find_late_orders(run, orders)),
    )
    passes(partial(process_landed, run, catalog_dir))
    change_type = (
        F.when(F.col("courier_before").isNull(), "insert")
        .otherwise("update")
        .alias("change_type")
    )
    joined = run.read("mart").join(before, "order_id", "left")
    changed = joined.filter(F.array(*_COUNTS) != F.array(*_BEFORE_COLUMNS))
    return changed.select("order_id", change_type, *_BEFORE_COLUMNS, *_COUNTS)


def rerun_mended_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill every archived month, repair and rerun each from its landed files, and report the mart changes.

    A conversation with a late-arriving order is an ``insert``; one overcounted due to a duplicate file is an ``update``.
    """
    job_dir = job_folder(spark, "mending", output_dir)
    runs = backfill_archive(spark, data_dir, f"{job_dir}/lake")
    catalog_dir = catalog_folder(spark, f"{job_dir}/lake")
    orders = across_runs(
        spark,
        runs,
        lambda run: records_of(run.read("orders")).drop("file_name"),
        "order_id bigint, city_code string",
    )
    orders = materialize(orders, "orders")

    def rerun(run: Run) -> DataFrame:
        return repair_and_rerun(
            run, orders, f"{job_dir}/restored/{run.run_date}", catalog_dir
        )

    return across_runs(spark, runs, rerun, _CHANGES_SCHEMA)


REPAIR_CHANGES_SQL = f"""
WITH {RUN_CLAUSES},
mended AS (
    SELECT run_date, order_id, count(*) FILTER (by_courier) AS num_messages_courier,
           count(*) FILTER (sender_app_type = 'Customer iOS') AS num_messages_customer
    FROM valid
    WHERE file_id IN (SELECT min(file_id) FROM input_files GROUP BY run_date, dataset, content)
      AND EXISTS (FROM file_orders WHERE order_id = valid.order_id AND run_date >= valid.run_date)
    GROUP BY ALL HAVING bool_or(chat_started_by_message)
)
SELECT run_date, order_id, if(mart.num_messages_courier IS NULL, 'insert', 'update') AS change_type,
       mart.num_messages_courier AS courier_before, mart.num_messages_customer AS customer_before,
       mended.num_messages_courier, mended.num_messages_customer
FROM mended LEFT JOIN mart USING (run_date, order_id)
WHERE courier_before IS DISTINCT FROM mended.num_messages_courier OR customer_before <> mended.num_messages_customer
"""
