"""Pack documents into as few fixed-length training sequences as possible, without splitting those that fit.

Pieces are hash-partitioned into pools of bounded size, each an independent bin-packing problem. An island-model
genetic algorithm solves each pool, with one Spark group per island. Between epochs, a shuffle migrates each island's
best packing to the next island in a ring topology.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.llm.bin_evolution import Island
from chatlake.llm.corpus import read_documents
from chatlake.llm.frames import (
    hash_partition_id,
    compute_partition_count,
    repartition_and_group,
    materialize_step,
)
from chatlake.llm.tokens import load_tokenizer, tokenize_into_pieces

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"

_INDIVIDUAL_SCHEMA = (
    "pool bigint, island bigint, lengths array<bigint>, packing array<int>, bins bigint"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_size: int = 8192,
    n_islands: int = 4,
    n_epochs: int = 3,
    population_size: int = 5,
    children: int = 20,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to every row, so that no sequence exceeds ``capacity``.

    The job fails unless every ``length`` is between 1 and ``capacity``. Duplicate rows are packed separately. Each
    island generates ``children`` offspring per epoch, unless its best packing is provably optimal. No pool is packed
    worse than by best-fit decreasing, and pooling adds about one sequence per ``2 * pool_size`` pieces.
    """
    staged = materialize_step(
        pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row")),
        "pieces",
    )
    length = F.col("row.length").cast("bigint")
    validated = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"length must be 1 to {capacity}")
    )
    # A row's position in the materialized table distinguishes it from duplicates and is stable across task retries.
    pool_id = hash_partition_id(
        compute_partition_count(staged.count(), pool_size),
        length,
        "_metadata.row_index",
        "_metadata.file_size",
    )
    row_id = F.struct("_metadata.file_name", "_metadata.row_index")
    pooled = staged.select(
        "row", validated.alias("length"), pool_id.alias("pool"), row_id.alias("address")
    )

    individuals = (
        pooled.groupBy("pool")
        .agg(F.sort_array(F.collect_list("length"), asc=False).alias("lengths"))
        .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(n_islands - 1))))
    )
    for epoch in range(n_epochs):
        individuals = _run_epoch(
            individuals, epoch, capacity, n_islands, population_size, children
        )
    best_packings = individuals.groupBy("pool").agg(
        F.min(F.struct("bins", "packing"))["packing"].alias("packing")
    )
    bin_assignments = best_packings.select(
        "pool", F.posexplode("packing").alias("item", "bin")
    )

    item_index = (
        F.row_number().over(
            Window.partitionBy("pool").orderBy(F.desc("length"), "address")
        )
        - 1
    )
    sequence_id = (F.shiftleft("pool", 32) + F.col("bin")).alias("sequence_id")
    cumulative_length = F.sum("length").over(
        Window.partitionBy("pool", "bin").orderBy("item")
    )
    assigned = pooled.withColumn("item", item_index).join(
        bin_assignments, ["pool", "item"]
    )
    return assigned.select(
        "row.*", sequence_id, (cumulative_length - F.col("length")).alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        docs,
        load_tokenizer(VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT,
        SEQUENCE_LENGTH,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each document is packed into training sequences of 4,096 tokens."""
    return plan_sequences(read_documents(spark, data_dir))


def _run_epoch(
    individuals: DataFrame,
    epoch: int,
    capacity: int,
    n_islands: int,
    population_size: int,
    children: int,
) -> DataFrame:
    """Evolve every island for one epoch.

    Each island's result depends only on its rows, regardless of their order, so task retries are deterministic.
    """

    def evolve_island(group: pa.Table) -> pa.Table:
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        island = Island(
            lengths, capacity, population_size, seed=(pool_id, island_id, epoch)
        )
        if epoch == 0:
            island.populate()
        else:
            for packing in group["packing"]:
                island.admit(packing.values.to_numpy())
        island.evolve(children)
        packings = [island.packings[0], *island.packings]
        return pa.table(
            {
                "pool": [pool_id] * len(packings),
                "island": [(island_id + 1) % n_islands]
                + [island_id] * (len(packings) - 1),
                "lengths": [lengths] * len(packings),
                "packing": packings,
                "bins": [int(packing.max()) + 1 for packing in packings],
            }
        )

    return repartition_and_group(individuals, "pool", "island").applyInArrow(
        evolve_island, _INDIVIDUAL_SCHEMA
    )
