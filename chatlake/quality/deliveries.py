"""Data quality checks on source deliveries: input file status, schema drift and live feed lateness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.json_text import effective_fields, field_types, with_json_array
from chatlake.functions.messages import SENT
from chatlake.functions.times import DAY, HOUR, MINUTE
from chatlake.operators.enhance import enhance
from chatlake.plain_sql import FEED_LINES_CTE, FILE_RECORDS_CTE, valid_messages_cte
from chatlake.scaling.running import SortedGroups, running_max
from chatlake.scaling.skew import HotKeys, salted_join, repartition_small_scan
from chatlake.sources.folders import DATASETS
from chatlake.sources.json_files import file_text
from chatlake.sources.json_lines import parse_lines
from chatlake.sources.tables import read_input_files, read_message_feed
from chatlake.storage.workspace import materialize

LATENESS_THRESHOLDS = (0, MINUTE, 10 * MINUTE, HOUR, DAY)


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, record count and, for duplicates, the first identical file in the same run.

    File contents are read once and never shuffled; duplicates are detected by SHA-256 digest.
    """
    is_known_dataset = F.col("dataset").isin(*DATASETS)
    status = (
        F.when(~is_known_dataset, "ignored")
        .when(F.col("records").isNotNull(), "ok")
        .when(~file_text().rlike(r"[^ \t\r\n]"), "empty")
        .otherwise("malformed")
    )
    file_stats = with_json_array(
        files, F.when(is_known_dataset, file_text()), fields=()
    ).select(
        "file_id",
        "run_date",
        "dataset",
        status.alias("status"),
        F.array_size("records").cast("bigint").alias("records"),
        F.sha2("content", 256).alias("digest"),
    )
    file_stats = materialize(file_stats, "file-facts")
    duplicate_groups = (
        file_stats.groupBy("digest", "run_date")
        .agg(F.min("file_id").alias("original"), F.count("*").alias("files"))
        .filter(F.col("files") > 1)
    )
    copy_of = F.nullif(F.col("original"), F.col("file_id")).alias("copy_of")
    audited = salted_join(file_stats, duplicate_groups, ["digest", "run_date"], "left")
    return audited.select(
        "file_id", "run_date", "dataset", "status", "records", copy_of
    )


def discover_fields(files: DataFrame) -> DataFrame:
    """Return the top-level fields and JSON types in each run's well-formed files, flagging new ones."""
    parsed = with_json_array(
        files.filter(F.col("dataset").isin(*DATASETS)), file_text(), fields=None
    )
    records = parsed.select("run_date", "dataset", F.explode("records").alias("record"))
    # Nearly all records share a few schemas, so aggregate by schema before exploding into fields.
    schema_counts = records.groupBy(
        "run_date", "dataset", field_types(F.col("record")).alias("fields")
    ).count()
    schema_counts = materialize(schema_counts, "json-shapes")
    totals = schema_counts.groupBy("run_date", "dataset").agg(
        F.sum("count").alias("objects")
    )
    first_seen = F.min("run_date").over(
        Window.partitionBy("dataset", "field_name", "json_type")
    )
    return (
        schema_counts.select(
            "run_date", "dataset", "count", F.inline(effective_fields(F.col("fields")))
        )
        .groupBy("run_date", "dataset", "field_name", "json_type")
        .agg(F.sum("count").alias("records"))
        .join(totals, ["run_date", "dataset"])
        .withColumn("record_share", F.col("records") / F.col("objects"))
        .withColumn("is_new", F.col("run_date") == first_seen)
        .drop("objects")
    )


def measure_lateness(
    feed: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Count valid lines that are late, or out of order within their ``order_id``, by more than each threshold."""
    lines = materialize(
        enhance(parse_lines(feed)).select("order_id", "received_at", "line_id", SENT),
        "feed-times",
    )
    arrivals = SortedGroups.cut_hot(
        lines, HotKeys.of(lines, "order_id"), ["received_at", "line_id"]
    )
    lines = arrivals.with_preceding(latest_before=running_max(F.col(SENT))).rows()
    received_seconds = F.unix_seconds("received_at")
    metrics = [
        F.struct(
            F.lit(threshold).alias("allowance_seconds"),
            F.count("*").alias("valid_lines"),
            F.count_if(received_seconds - F.col(SENT) > threshold).alias("late_lines"),
            F.count_if(F.col("latest_before") - F.col(SENT) > threshold).alias(
                "out_of_order_lines"
            ),
        )
        for threshold in thresholds
    ]
    return lines.agg(F.array(*metrics).alias("figures")).select(F.inline("figures"))


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each input file so that problems can be reported upstream before the run.

    ``status`` is ``ignored``, ``empty``, ``malformed`` or ``ok``. For duplicates, ``copy_of`` is the first
    byte-identical file in the same run.
    """
    return audit_files(
        repartition_small_scan(read_input_files(spark, data_dir), "file_id")
    )


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count top-level JSON fields and types per run to detect schema drift early.

    ``is_new`` marks the first run in which a dataset had that field with that type.
    """
    return discover_fields(
        repartition_small_scan(read_input_files(spark, data_dir), "file_id")
    )


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed lines a streaming job would drop at each allowed lateness threshold.

    A line is late if its event time lags its arrival time by more than the threshold, and out of order if it lags
    the latest event time already received for the same ``order_id`` by more than the threshold.
    """
    return measure_lateness(
        repartition_small_scan(read_message_feed(spark, data_dir), "line_id")
    )


FILE_AUDIT_SQL = rf"""
WITH {FILE_RECORDS_CTE}
SELECT file_id, run_date, dataset,
       CASE WHEN dataset NOT IN ('messages', 'orders') THEN 'ignored'
            WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'empty'
            WHEN file.records IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       if(status = 'ok', len(file.records), NULL) AS records,
       nullif(min(file_id) OVER (PARTITION BY run_date, content), file_id) AS copy_of
FROM parsed_files file
"""

DISCOVERED_FIELDS_SQL = f"""
WITH {FILE_RECORDS_CTE},
objects AS (
    SELECT *, count(*) OVER (PARTITION BY run_date, dataset) AS objects
    FROM file_records WHERE dataset IN ('messages', 'orders')
),
fields AS (
    SELECT *, CASE json_type(record -> ('/' || field_name))
                  WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
                  WHEN 'VARCHAR' THEN 'string' ELSE lower(json_type(record -> ('/' || field_name)))
              END AS json_type
    FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field_name FROM objects)
)
SELECT run_date, dataset, field_name, json_type, count(*) AS records, count(*) / max(objects) AS record_share,
       run_date = min(run_date) OVER (PARTITION BY dataset, field_name, json_type) AS is_new
FROM fields GROUP BY run_date, dataset, field_name, json_type
"""

LATENESS_SQL = f"""
WITH {FEED_LINES_CTE}, {valid_messages_cte("feed_lines")},
timed AS (
    SELECT received - sent AS lag, max(sent) OVER earlier - sent AS disorder
    FROM valid
    WINDOW earlier AS (
        PARTITION BY order_id ORDER BY received_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT allowance_seconds, (SELECT count(*) FROM timed) AS valid_lines,
       (SELECT count(*) FROM timed WHERE lag > allowance_seconds) AS late_lines,
       (SELECT count(*) FROM timed WHERE disorder > allowance_seconds) AS out_of_order_lines
FROM (SELECT unnest({list(LATENESS_THRESHOLDS)}) AS allowance_seconds)
"""
