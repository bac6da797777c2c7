"""A durable progress log of JSON entries numbered from 1. The latest entry holds the current state."""

import json
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.storage.filesystem import Folder


class Journal:
    """An append-only log with atomic writes. It is thread-safe, but only one job may write at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._length = 0
        self._state: dict = {}
        self._lock = threading.Lock()

    def __len__(self) -> int:
        with self._lock:
            self._catch_up()
            return self._length

    def state(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        with self._lock:
            self._catch_up()
            return self._state

    def put(self, state: dict) -> None:
        """Append ``state`` as a new entry."""
        self.update(lambda _: state)

    def update(self, update_fn: Callable[[dict], dict]) -> None:
        """Apply ``update_fn`` to the current state and append the result."""
        with self._lock:
            self._catch_up()
            state = update_fn(self._state)
            self._folder.create_text(str(self._length + 1), json.dumps(state, indent=1))
            self._length, self._state = self._length + 1, state

    def _catch_up(self) -> None:
        """Load the latest entry using exponential search, which stays cheap for long-running streams."""
        length, step = self._length, 1
        while step:
            if self._folder.has(str(length + step)):
                length, step = length + step, step * 2
            else:
                step //= 2
        if length > self._length:
            self._length, self._state = length, json.loads(
                self._folder.read_text(str(length))
            )


def fingerprint(df: DataFrame) -> int:
    """Compute an order-independent checksum of the rows. Checksums of multiple tables can be combined by summing."""
    columns = [
        expr for name in df.columns for expr in (F.col(name), F.col(name).isNull())
    ]
    return int(df.agg(F.sum(F.xxhash64(*columns).cast("decimal(28)"))).first()[0] or 0)


def pin_parameters(spark: SparkSession, path: str, **parameters: object) -> None:
    """Persist the parameters used to build a directory's tables, and raise if a later call passes different ones."""
    journal = Journal(spark, f"{path}/_parameters")
    if not journal.state():
        journal.put(parameters)
    if journal.state() != parameters:
        raise ValueError(
            f"{path} was built with {journal.state()}, not {parameters}; use a new folder"
        )
