"""Data skew utilities: hot key detection, salted joins and distributed row replication."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from chatlake.session import shuffle_partitions

SALT_COLUMN = "_salt"

# A key is hot if it would fill a shuffle partition by itself or exceeds this fraction of all rows. Its rows are split
# into salt buckets with a target size of at least MIN_PIECE_ROWS, several per task, so that they hash evenly to tasks.
HOT_KEY_THRESHOLD = 0.01
MIN_PIECE_ROWS = 2_000
SALT_BUCKETS_PER_TASK = 4

COPIES_PER_CHUNK = 20_000
MAX_BROADCAST_ROWS = 1_000_000

_SKETCH_MERGE_TASKS = 256
_MIN_HOT_KEY_THRESHOLD = 1e-4


def sketch_merge_bucket() -> Column:
    """Return an extra grouping column that distributes the merging of per-partition sketches across tasks."""
    return (F.spark_partition_id() % _SKETCH_MERGE_TASKS).alias("_lane")


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each column's values, including null, that occur in at least ``min_share`` of the rows.

    Uses a single pass with fixed-size sketches. There are no false negatives, and ``approx_rows`` overestimates
    by less than ``min_share / 3`` of the total, so each column yields fewer than ``2 / min_share`` rows.
    """
    max_tracked = F.lit(math.ceil(8 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    unpivoted_df = df.select(*columns).unpivot(
        [], list(columns), "key_column", "key_value"
    )
    partial_sketches = unpivoted_df.groupBy("key_column", sketch_merge_bucket()).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("key_value"), max_tracked
        ).alias("sketch"),
        F.count("*").alias("total_rows"),
    )
    merged_sketches = partial_sketches.groupBy("key_column").agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total_rows").alias("total_rows"),
    )
    estimates = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    return merged_sketches.select(
        "key_column", estimates.alias("key_value", "approx_rows"), "total_rows"
    ).filter(F.col("approx_rows") / F.col("total_rows") >= min_share)


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a column, with ``pieces`` mapping each key to its number of salt buckets.

    Hot keys affect only partitioning. Every operator returns the same rows regardless of which keys are marked hot.
    """

    column: str
    pieces: Mapping[object, int] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "HotKeys":
        """Detect hot keys in one pass over the column. The number of keys is bounded regardless of data size."""
        frequent = frequent_values(
            df, [column], _hot_key_threshold(df.sparkSession)
        ).collect()
        sizes = {row.key_value: row.approx_rows for row in frequent}
        return cls(
            column,
            (
                _salt_bucket_counts(df.sparkSession, sizes, frequent[0].total_rows)
                if sizes
                else {}
            ),
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, column: str, size: str) -> "HotKeys":
        """Detect hot keys from precomputed per-key row counts in the ``size`` column."""
        spark = counts.sparkSession
        candidates = counts.select(column, size).filter(F.col(size) > MIN_PIECE_ROWS)
        # At most 1 / threshold keys can reach the hot key threshold.
        sizes = dict(
            candidates.orderBy(F.desc(size))
            .limit(math.ceil(1 / _hot_key_threshold(spark)))
            .collect()
        )
        return cls(
            column,
            (
                _salt_bucket_counts(spark, sizes, counts.agg(F.sum(size)).first()[0])
                if sizes
                else {}
            ),
        )

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key and is never null."""
        return self._is_among(self.pieces)

    def spread(self, df: DataFrame) -> DataFrame:
        """Salt the large side by hashing row content and input partition ID, so task retries get the same salts.

        Identical rows are only guaranteed the same salt if they are in the same input partition.
        """
        hashable_columns = [
            column.name for column in df.schema if _is_hashable(column.dataType)
        ]
        salt = F.pmod(
            F.hash(F.spark_partition_id(), *hashable_columns), self._pieces_of_row()
        )
        return df.withColumn(SALT_COLUMN, F.when(self.is_hot(), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot-key row of the lookup side once per salt bucket."""
        return lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._pieces_of_row() - 1))
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Perform a salted join, equivalent to ``df.join(lookup_df, on, how)`` for inner, left, semi and anti joins."""
        if not self.pieces:
            return df.join(lookup_df, list(on), how)
        return (
            self.spread(df)
            .join(self.replicate(lookup_df), [*on, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def _is_among(self, keys: Collection) -> Column:
        key_col = F.col(self.column)
        return F.when(key_col.isNull(), None in keys).otherwise(
            key_col.isin([key for key in keys if key is not None])
        )

    def _pieces_of_row(self) -> Column:
        buckets = F.when(~self.is_hot(), 1)
        for count in set(self.pieces.values()):
            buckets = buckets.when(
                self._is_among(
                    [key for key in self.pieces if self.pieces[key] == count]
                ),
                count,
            )
        return buckets.otherwise(1)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized DataFrame to a lookup with few rows per key, salting hot values of the first join key."""
    return HotKeys.of(df, on[0]).join(df, lookup_df, on, how)


def broadcast_if_small(df: DataFrame, estimated_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small. Runs a count unless ``estimated_rows`` is given."""
    row_count = df.count() if estimated_rows is None else estimated_rows
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def repeat_rows(
    df: DataFrame, copies: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row by the count in the ``copies`` column, which must be at least 1.

    Counts above ``chunk_size`` are split into chunks and shuffled before exploding, so even billions of copies
    are generated in parallel across all tasks. Other rows are exploded without a shuffle.
    """
    count = F.col(copies)
    offsets = F.explode(
        F.sequence(F.lit(0).cast("bigint"), count - 1, F.lit(chunk_size).cast("bigint"))
    )
    chunks = (
        df.filter(count > chunk_size)
        .withColumn("_offset", offsets)
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_offset")
        .withColumn(copies, F.least(count - F.col("_offset"), F.lit(chunk_size)))
        .drop("_offset")
    )
    all_chunks = df.filter(count <= chunk_size).unionByName(chunks)
    return all_chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), count))).drop(
        "_copy", copies
    )


def repartition_small_scan(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan across all cores if it would use fewer than half of them; otherwise return it unchanged.

    JSON compresses well and is slow to parse, so input splits sized by on-disk bytes leave cores idle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_column)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def _salt_bucket_counts(
    spark: SparkSession, sizes: Mapping[object, int], total_rows: int
) -> dict[object, int]:
    """Return the number of salt buckets for each key above the hot key threshold, proportional to its row count."""
    bucket_size = max(
        MIN_PIECE_ROWS, total_rows / (SALT_BUCKETS_PER_TASK * shuffle_partitions(spark))
    )
    row_threshold = max(bucket_size, _hot_key_threshold(spark) * total_rows)
    return {
        key: math.ceil(row_count / bucket_size)
        for key, row_count in sizes.items()
        if row_count > row_threshold
    }


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(struct_field.dataType) for struct_field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def _hot_key_threshold(spark: SparkSession) -> float:
    return max(
        min(HOT_KEY_THRESHOLD, 1 / shuffle_partitions(spark)), _MIN_HOT_KEY_THRESHOLD
    )
