"""Cumulative message, order and conversation tables, updated incrementally by each monthly run."""

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from chatlake.errors import DataQualityError
from chatlake.functions.messages import CUSTOMER_APPS
from chatlake.incremental.mart import MartStore
from chatlake.incremental.messages import MessageStore
from chatlake.incremental.orders import OrderStore
from chatlake.operators.views import register_views
from chatlake.plans.run import Run
from chatlake.session import run_concurrently
from chatlake.sources.json_files import records_of
from chatlake.storage.compaction import compact
from chatlake.storage.journal import Journal, fingerprint


class History:
    """Cumulative tables that, unlike per-run marts, handle cross-month conversations and late-arriving rows."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        customer_apps: Sequence[str] = CUSTOMER_APPS,
    ):
        self.spark = spark
        self._folder = base_dir
        self._customer_apps = customer_apps
        self._editions = Journal(spark, f"{base_dir}/_editions")
        self._open_current_edition()

    def add(self, run: Run, restate: bool = False) -> None:
        """Merge the run's parsed records into the tables. On retry, tables that already have them are skipped.

        Merged counts cannot be rolled back, so a run previously added with different records is rejected. With
        ``restate``, all tables are instead rebuilt from the lake's runs, which costs as much as the original loads.
        """
        messages, orders = [
            records_of(run.read(name)).drop("file_name")
            for name in ("messages", "orders")
        ]
        if not self._record(
            str(run.run_date), [fingerprint(messages), fingerprint(orders)]
        ):
            if not restate:
                raise DataQualityError(
                    f"Run {run.run_date} was added with other records; restate the history"
                )
            self._rebuild(run.lake_dir)
            return
        merge_tasks = [
            partial(self.messages.merge_runs, messages),
            partial(self.orders.apply_run, orders, run.run_date),
            partial(self.mart.apply_run, messages, orders, run.run_date),
        ]
        run_concurrently(self.spark, merge_tasks)
        compact(self.messages.table)

    def register_views(self) -> None:
        """Register the tables as temporary views, using the same view names as a single run."""
        register_views(self.messages.read(), self.orders.read(), self.mart.read())

    def _open_current_edition(self) -> None:
        edition_dir = self._folder + self._editions.state().get("subfolder", "")
        self.messages = MessageStore(self.spark, f"{edition_dir}/messages")
        self.orders = OrderStore(self.spark, f"{edition_dir}/orders")
        self.mart = MartStore(self.spark, f"{edition_dir}/mart", self._customer_apps)
        self._added = Journal(self.spark, f"{edition_dir}/_added_runs")

    def _record(self, run_date: str, fingerprints: list[int]) -> bool:
        """Record the fingerprints if the run date is new, and return whether they match the recorded ones."""
        if run_date not in self._added.state():
            self._added.update(lambda state: state | {run_date: fingerprints})
        return self._added.state()[run_date] == fingerprints

    def _rebuild(self, lake_dir: str) -> None:
        """Rebuild all three tables. Readers see the old ones until a single commit switches to the new edition."""
        subfolder = f"/edition-{uuid.uuid4().hex[:12]}"
        new_history = History(self.spark, self._folder + subfolder, self._customer_apps)
        for run_date in sorted(self._added.state()):
            new_history.add(Run(self.spark, lake_dir, date.fromisoformat(run_date)))
        self._editions.put({"subfolder": subfolder})
        self._open_current_edition()
