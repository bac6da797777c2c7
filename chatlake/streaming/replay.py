"""Backfill a streaming job by replaying historical tables, unchanged and in arrival order.

The tables are split into deliveries of about ``batch_rows`` rows, each of which becomes one micro-batch; rows with
the same arrival time stay together. After each delivery the job restarts from its checkpoint and stops once it has
processed the available data, so a backfill can be interrupted and resumed at any point.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.errors import DataQualityError
from chatlake.storage.datasets import write_parquet
from chatlake.storage.filesystem import Folder
from chatlake.storage.journal import Journal, fingerprint
from chatlake.streaming.job import StreamJob

BATCH_ROWS = 100_000_000
# Restart even a small backfill once, so that checkpoint recovery problems surface early.
MIN_DELIVERIES = 2


class ArrivalColumn(NamedTuple):
    """An arrival time column, with conversions to and from an integer."""

    column: str
    to_number: Callable[[Column], Column]
    from_number: Callable[[Column], Column]

    def span(self, start: int | None, end: int) -> Column:
        """Return a filter for arrival times in ``[start, end)`` that supports Parquet predicate pushdown."""
        is_before_end = F.col(self.column) < self.from_number(F.lit(end))
        return (
            is_before_end
            if start is None
            else is_before_end & (F.col(self.column) >= self.from_number(F.lit(start)))
        )


BY_RUN_DATE = ArrivalColumn("run_date", F.unix_date, F.date_from_unix_date)
BY_RECEIVED_AT = ArrivalColumn("received_at", F.unix_seconds, F.timestamp_seconds)


def replay(
    job: StreamJob,
    source_dfs: Sequence[DataFrame],
    arrival: ArrivalColumn,
    batch_rows: int = BATCH_ROWS,
) -> None:
    """Replay each source into the job as a separate file stream. Staged deliveries are deleted once processed."""
    sources_by_dir = {
        f"{job.folder}/inbox-{index}": df for index, df in enumerate(source_dfs)
    }
    staged_deliveries: list[tuple[str, str]] = []

    def write_delivery(delivery_id: int, predicate: Column) -> None:
        for staging_dir, df in sources_by_dir.items():
            write_parquet(df.filter(predicate), f"{staging_dir}/{delivery_id}")
            staged_deliveries.append((staging_dir, str(delivery_id)))

    def process_available() -> None:
        reader = job.spark.readStream.option("recursiveFileLookup", "true")
        job.start(
            *[
                reader.schema(df.schema).parquet(path)
                for path, df in sources_by_dir.items()
            ]
        ).awaitTermination()
        while staged_deliveries:
            staging_dir, name = staged_deliveries.pop()
            Folder(job.spark, staging_dir).remove(name)

    run_deliveries(
        job, source_dfs, arrival, batch_rows, write_delivery, process_available
    )


def run_deliveries(
    job: StreamJob,
    source_dfs: Sequence[DataFrame],
    arrival: ArrivalColumn,
    batch_rows: int,
    write_delivery: Callable[[int, Column], None],
    process_available: Callable[[], None],
) -> None:
    """Stage and process the rows that arrived after the last delivery recorded in the job's journal.

    Raises ``DataQualityError`` if the source rows in the range already delivered have changed.
    """

    def compute_fingerprint(predicate: Column) -> int:
        return sum(fingerprint(df.filter(predicate)) for df in source_dfs)

    journal = Journal(job.spark, f"{job.folder}/_deliveries")
    start, delivered_fingerprint = journal.state().get(
        "delivered_until"
    ), journal.state().get("fingerprint", 0)
    if (
        start is not None
        and compute_fingerprint(arrival.span(None, start)) != delivered_fingerprint
    ):
        raise DataQualityError(
            f"Rows that {job.folder} has taken in have changed since; backfill into a new folder"
        )
    pending_boundaries = [
        end
        for end in _delivery_boundaries(source_dfs, arrival, batch_rows)
        if start is None or end > start
    ]
    for end in pending_boundaries:
        write_delivery(len(journal), arrival.span(start, end))
        start, delivered_fingerprint = end, delivered_fingerprint + compute_fingerprint(
            arrival.span(start, end)
        )
        journal.put({"delivered_until": end, "fingerprint": delivered_fingerprint})
        process_available()
    if not pending_boundaries:
        # An earlier backfill may have stopped after staging its last delivery but before processing it.
        process_available()


def _delivery_boundaries(
    source_dfs: Sequence[DataFrame], arrival: ArrivalColumn, batch_rows: int
) -> list[int]:
    """Return exclusive upper bounds that split the arrival times into ranges with roughly equal row counts."""
    arrivals_df = reduce(
        DataFrame.unionByName, [df.select(arrival.column) for df in source_dfs]
    )
    num_deliveries = max(MIN_DELIVERIES, math.ceil(arrivals_df.count() / batch_rows))
    arrival_time = arrival.to_number(F.col(arrival.column))
    fractions = [i / num_deliveries for i in range(1, num_deliveries)]
    quantiles, latest = arrivals_df.agg(
        F.approx_percentile(arrival_time, fractions, 100 * num_deliveries),
        F.max(arrival_time),
    ).first()
    return sorted({bound + 1 for bound in [*(quantiles or []), latest or 0]})
