"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import functools
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatlake.storage.datasets import write_parquet
from chatlake.storage.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def job_folder(spark: SparkSession, prefix: str, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path in the shared scratch directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{_shared_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. This truncates lineage and survives executor loss."""
    return write_parquet(df, job_folder(df.sparkSession, prefix), partition_by)


class Scratch:
    """Manages the named intermediate tables of one computation. Only deletes tables that it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = job_folder(spark, "scratch")
        self._folders: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as ``name``, deleting any previous table of that name after the write succeeds."""
        table_dir = f"{name}-{uuid.uuid4().hex}"
        stored_df = write_parquet(df, f"{self._path}/{table_dir}")
        self.release(name)
        self._folders[name] = table_dir
        return stored_df

    def release(self, name: str) -> None:
        """Delete a table that will not be read again."""
        if name in self._folders:
            Folder(self._spark, self._path).remove(self._folders.pop(name))

    def release_all(self) -> None:
        """Delete all tables created by this instance."""
        for name in list(self._folders):
            self.release(name)


def _shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(_local_scratch_dir().name)
    return sc.getCheckpointDir()


@functools.cache
def _local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for local-mode sessions, which is cleaned up on process exit."""
    return tempfile.TemporaryDirectory(prefix="chatlake-", ignore_cleanup_errors=True)
