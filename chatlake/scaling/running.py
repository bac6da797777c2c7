"""Running aggregates within groups that may be too large for one task.

A window partitioned by ``order_id`` would sort all rows of a hot key, such as a year of help desk messages, in
one task. Instead, large groups are range partitioned by their sort order into equal-sized blocks, regardless of
skew. Each block is a separate window partition, seeded with the aggregate of its group's preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chatlake.scaling.skew import HotKeys
from chatlake.storage.workspace import materialize

_BLOCK_COLUMN = "_block"
_UNSPLIT_BLOCK = -1


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a null-safe function to combine two partial aggregates."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running sum that starts at 0."""
    zero = F.lit(0)
    return RunningAggregate(
        value.cast("bigint"),
        F.sum,
        lambda left, right: F.coalesce(left, zero) + F.coalesce(right, zero),
    )


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum, which is null until the first non-null value."""
    return RunningAggregate(value, F.max, F.greatest)


def previous_row(*columns: str) -> RunningAggregate:
    """Track the frame's last row as a struct, or null. ``columns`` must start with the ascending sort columns."""
    return running_max(F.struct(*columns))


@dataclass(frozen=True)
class SortedGroups:
    """Rows that are grouped by ``keys``, sorted by ``order`` within a group, and assigned to blocks."""

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[str | Column]

    @classmethod
    def cut_all(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
    ) -> "SortedGroups":
        """Range partition all groups into blocks. Use for a few large groups with rare ties. Null is a valid key."""
        return cls(
            _materialize_blocks(df.repartitionByRange(*keys, *order_by)), keys, order_by
        )

    @classmethod
    def cut_hot(
        cls, df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str | Column]
    ) -> "SortedGroups":
        """Split only hot-key groups into blocks. Use for many groups; the rest stay unsplit and are shuffled once."""
        blocks = df.filter(~hot_keys.is_hot()).withColumn(
            _BLOCK_COLUMN, F.lit(_UNSPLIT_BLOCK)
        )
        if num_blocks := sum(hot_keys.pieces.values()):
            # Use the round-robin partition ID as a tiebreaker so that range boundaries can split tied rows.
            hot_df = (
                df.filter(hot_keys.is_hot())
                .repartition(num_blocks)
                .withColumn("_lane", F.spark_partition_id())
            )
            partitioned_df = hot_df.repartitionByRange(
                num_blocks, hot_keys.column, *order_by, "_lane"
            ).drop("_lane")
            blocks = blocks.unionByName(_materialize_blocks(partitioned_df))
        return cls(blocks, [hot_keys.column], order_by)

    def with_preceding(self, **aggregates: RunningAggregate) -> "SortedGroups":
        """Add one column per aggregate, computed over the group's preceding rows, excluding the current row."""
        return self._with(
            aggregates, self._in_block().rowsBetween(Window.unboundedPreceding, -1)
        )

    def with_running(self, **aggregates: RunningAggregate) -> "SortedGroups":
        """Like ``with_preceding``, but include the current row and its ties."""
        return self._with(aggregates, self._in_block())

    def rows(self) -> DataFrame:
        """Return the rows with all added aggregate columns, which share a single shuffle."""
        return self.blocks.drop(_BLOCK_COLUMN)

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(*self.order)

    def _with(
        self, aggregates: dict[str, RunningAggregate], window: WindowSpec
    ) -> "SortedGroups":
        join_condition = [
            F.col(name).eqNullSafe(F.col("_seed")[name])
            for name in (_BLOCK_COLUMN, *self.keys)
        ]
        # Only a block's first group can start in an earlier block, so there are fewer seeds to broadcast than blocks.
        seeded_df = self.blocks.join(
            F.broadcast(self._seeds(aggregates)), join_condition, "left"
        )
        columns = {
            name: agg.combine(
                F.col("_seed")[name], agg.aggregate(agg.value).over(window)
            )
            for name, agg in aggregates.items()
        }
        return replace(self, blocks=seeded_df.withColumns(columns).drop("_seed"))

    def _seeds(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each block that continues a group, return the aggregates of that group's preceding blocks."""
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy(_BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = [
            agg.aggregate(name).over(preceding).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            self.blocks.filter(F.col(_BLOCK_COLUMN) != _UNSPLIT_BLOCK)
            .groupBy(*self.keys, _BLOCK_COLUMN)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
            .select(
                *self.keys,
                _BLOCK_COLUMN,
                *prefix_aggs,
                F.count("*").over(preceding).alias("_earlier_blocks"),
            )
            .filter(F.col("_earlier_blocks") > 0)
            .select(F.struct(*self.keys, _BLOCK_COLUMN, *aggregates).alias("_seed"))
        )


def _materialize_blocks(partitioned_df: DataFrame) -> DataFrame:
    """Materialize block assignments so that seeds and windows agree, since Spark picks range bounds by sampling."""
    return materialize(
        partitioned_df.withColumn(_BLOCK_COLUMN, F.spark_partition_id()), "blocks"
    )
