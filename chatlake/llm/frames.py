"""DataFrame helpers for adding operator results to a table of documents."""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chatlake.llm.arrays import iter_batch_slices
from chatlake.scaling.skew import HotKeys, broadcast_if_small
from chatlake.session import (
    TRANSFER_BYTES,
    TRANSFER_SETTING,
    set_default_conf,
    session_settings,
    shuffle_partitions,
)
from chatlake.storage.workspace import materialize

BATCH_BYTES = 1 << 20


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def annotate_batches(
    df: DataFrame,
    batch_fn: Callable[..., Sequence[tuple]],
    fields: str,
    text: Column,
    *extra_cols: Column | str
) -> DataFrame:
    """Add the columns in the DDL schema ``fields`` using an Arrow UDF, without a shuffle.

    ``batch_fn`` takes one list per input column and returns one tuple per row. To bound memory usage, each batch has
    at most ``BATCH_BYTES`` of ``text``, or a single larger value. ``text`` must be non-null. Sets ``TRANSFER_SETTING``
    to ``TRANSFER_BYTES`` unless the session already configures it; this does not affect results.
    """
    set_default_conf(df.sparkSession, TRANSFER_SETTING, TRANSFER_BYTES)
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def apply_in_batches(*inputs: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for batch_slice in iter_batch_slices(
            pc.binary_length(inputs[0]).to_numpy(), BATCH_BYTES
        ):
            results.append(
                pa.array(
                    batch_fn(*[values[batch_slice].to_pylist() for values in inputs]),
                    arrow_type,
                )
            )
        return pa.concat_arrays(results)

    # Wrap the UDF in a generator so it is evaluated only once, even if a filter on its result is pushed down.
    annotations = F.inline(
        F.array(F.arrow_udf(apply_in_batches, schema)(text, *extra_cols))
    )
    return df.select(
        *[_quoted_column(name) for name in _column_names_except(df, schema.names)],
        annotations
    )


def annotate_rows(
    df: DataFrame,
    row_fn: Callable[..., tuple],
    fields: str,
    text: Column,
    *extra_cols: Column | str
) -> DataFrame:
    """Add ``fields`` by applying ``row_fn`` to each row. See ``annotate_batches``."""
    return annotate_batches(
        df, lambda *inputs: list(map(row_fn, *inputs)), fields, text, *extra_cols
    )


def document_key() -> Column:
    """Build a composite key of id and text hash, as ids may repeat. Rows with the same id and text are one document."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("variant"),
    ).alias("key")


def deduplicate_hot_ids(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicating only the rows whose id is a hot key."""
    texts = docs.select("doc_id", "text")
    hot_ids = _find_hot_ids(docs)
    return (
        texts.where(~hot_ids.is_hot()).union(texts.where(hot_ids.is_hot()).distinct())
        if hot_ids.pieces
        else texts
    )


def join_by_key(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Join documents, each packed into a ``row`` struct, to their annotations on ``key``. Hot ids are salted."""
    # Match the join key types to avoid an implicit cast, so the result stays partitioned by key.
    keyed = docs.select(
        document_key().cast(annotations.schema["key"].dataType).alias("key"),
        F.struct("*").alias("row"),
    )
    return replace(_find_hot_ids(docs), column="key.doc_id").join(
        keyed, annotations, ["key"], how
    )


def attach_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations``, which must have at most one row per ``key``. Unmatched documents get nulls."""
    new_cols = _column_names_except(annotations, ["key"])
    joined = join_by_key(docs, annotations, "left")
    return joined.select(
        *[
            F.col("row")[name].alias(name)
            for name in _column_names_except(docs, new_cols)
        ],
        *new_cols
    )


def materialize_step(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to the shared scratch space and clean up its upstream shuffle files."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label)


def compute_partition_count(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def hash_partition_id(num_partitions: int | Column, *columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic partition id in ``[0, num_partitions)``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_partitions))


def downsample_by_stratum(
    df: DataFrame, stratum: Column, rows_per_stratum: int, *identity: str
) -> DataFrame:
    """Sample the rows of about ``rows_per_stratum`` distinct ``identity`` values per stratum by hash.

    Does not shuffle the rows. Adds ``draw``, the row's expected rank in a random ordering of its stratum.
    """
    stratified = df.withColumn("stratum", stratum)
    id_hash = hash_partition_id(2**53, *identity)
    sizes = materialize_step(
        stratified.groupBy("stratum").agg(
            F.approx_count_distinct(id_hash).alias("tickets")
        ),
        "strata",
    )
    expected_rank = id_hash / 2**53 * F.col("tickets")
    ranked = stratified.join(broadcast_if_small(sizes), "stratum").select(
        *df.columns, expected_rank.alias("draw")
    )
    return ranked.where(F.col("draw") < rows_per_stratum)


def repartition_and_group(df: DataFrame, *columns: str) -> GroupedData:
    """Group by ``columns`` across all shuffle partitions to parallelize compute-heavy work on small rows."""
    return df.repartition(shuffle_partitions(df.sparkSession), *columns).groupBy(
        *columns
    )


def _find_hot_ids(docs: DataFrame) -> HotKeys:
    return HotKeys.of(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id")), "doc_id"
    )


def _column_names_except(df: DataFrame, excluded: Collection[str]) -> list[str]:
    return [name for name in df.columns if name.lower() not in excluded]


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
