"""Near-duplicate document detection using SimHash fingerprints (Manku, Jain and Das Sarma, 2007).

Two fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks. Six blocks and a distance of three
give twenty bucket keys of about 32 bits, and every similar pair shares at least one. Fingerprints are deduplicated
first, oversized buckets are split the same way, and each bucket emits a spanning forest instead of all its pairs.
"""

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chatlake.llm.arrays import is_run_start
from chatlake.llm.corpus import read_documents
from chatlake.llm.frames import (
    annotate_rows,
    document_key,
    hash_partition_id,
    join_by_key,
    compute_partition_count,
    materialize_step,
    to_utf8_bytes,
)
from chatlake.scaling.components import connected_components
from chatlake.scaling.skew import broadcast_if_small, salted_join
from chatlake.session import shuffle_partitions

BITS = 64
SEED = 42
MAX_BUCKET_SIZE = 2048

_MEMBERS_PER_GROUP = 50_000
_GROUPS_PER_TASK = 4
_SHINGLE_BATCH_SIZE = 50_000
# A bucket contains the fingerprints for which ``fingerprint & fixed == bits``.
_BUCKET_KEY = ["fixed", "bits"]


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is
    treated as a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[shift:] for shift in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. Null and empty
    texts have fingerprint zero and are grouped like any other. Rows with a null id are also grouped; a group with
    only null ids has a null ``component_id``. Duplicate input rows are preserved.
    """
    members, representatives = _find_components(docs, shingle_words, max_distance)
    component_ids = representatives.select(
        "component", F.col("key.doc_id").alias("component_id")
    )
    return salted_join(members, component_ids, ["component"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, choosing the smallest id (nulls last)."""
    _, representatives = _find_components(docs, shingle_words, max_distance)
    return (
        join_by_key(docs, representatives, "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not (0 <= max_distance and 2**max_distance <= MAX_BUCKET_SIZE):
        raise ValueError(
            f"max_distance must be between 0 and {MAX_BUCKET_SIZE.bit_length() - 1}"
        )
    masks = _build_key_masks(max_distance + key_blocks, key_blocks)
    num_groups = compute_partition_count(
        fingerprints.count() * len(masks), _MEMBERS_PER_GROUP
    )
    num_groups = max(
        num_groups, _GROUPS_PER_TASK * shuffle_partitions(fingerprints.sparkSession)
    )
    members = _assign_buckets(fingerprints, F.lit(masks).cast("array<bigint>"))
    finalized = []
    while not (
        oversized := materialize_step(
            _find_oversized_buckets(members), "crowded-buckets"
        )
    ).isEmpty():
        oversized = broadcast_if_small(
            oversized.withColumn(
                "masks", _refine_masks(F.col("varying"), max_distance + 1)
            )
        )
        finalized.append(members.join(oversized, _BUCKET_KEY, "left_anti"))
        members = materialize_step(
            _assign_buckets(
                members.join(oversized, _BUCKET_KEY), F.col("masks")
            ).distinct(),
            "buckets",
        )
    return (
        reduce(DataFrame.unionByName, finalized, members)
        .select(
            hash_partition_id(num_groups, *_BUCKET_KEY).alias("group"),
            "fixed",
            "fingerprint",
        )
        .groupBy("group")
        .applyInArrow(
            lambda group: _link_buckets(group, max_distance),
            "node bigint, neighbour bigint",
        )
        .distinct()
    )


def simhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over three-word shingles and its near-duplicate group at Hamming distance 3."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    )


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key``, ``fingerprint`` and ``component``, and each component's representative ``key``."""
    texts = docs.select(document_key(), "text")
    hashed = annotate_rows(
        texts,
        lambda text: (compute_simhash(text, shingle_words),),
        "fingerprint bigint",
        to_utf8_bytes("text"),
    )
    hashed = materialize_step(hashed.drop("text"), "fingerprints")
    fingerprints = materialize_step(
        hashed.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    labels = connected_components(
        link_similar_fingerprints(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = salted_join(hashed, labels, ["fingerprint"], "left")
    members = materialize_step(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    return members, members.groupBy("component").agg(min_key.alias("key"))


def _build_key_masks(num_blocks: int, key_blocks: int) -> list[int]:
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(list(map(sum, combinations(block_masks, key_blocks))), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    members = fingerprints.select("fingerprint", F.explode(masks).alias("fixed"))
    return members.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("fixed")))


def _find_oversized_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets larger than ``MAX_BUCKET_SIZE``, each with a mask of the bits that vary within it."""
    varying_mask = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    bucket_stats = members.groupBy(*_BUCKET_KEY).agg(
        varying_mask, F.count("*").alias("size")
    )
    return bucket_stats.filter(F.col("size") > MAX_BUCKET_SIZE).drop("size")


def _refine_masks(varying_mask: Column, num_blocks: int) -> Column:
    """Split the varying bits into blocks round-robin; each returned mask covers one block plus the constant bits."""
    varying_bits = F.filter(
        F.lit(1 << np.arange(BITS)), lambda bit: varying_mask.bitwiseAND(bit) != 0
    )

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(varying_bits, lambda _, idx: idx % num_blocks == block)
        return F.aggregate(
            block_bits, F.bitwise_not(varying_mask), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_mask)


def _link_buckets(group: pa.Table, max_distance: int) -> pa.Table:
    """Check Hamming distances within each bucket and link each fingerprint to the smallest in its component."""
    fingerprints = group["fingerprint"].to_numpy()
    masks = group["fixed"].to_numpy()
    order = np.lexsort((fingerprints & masks, masks))
    fingerprints = fingerprints[order]
    masks = masks[order]
    bucket_ids = np.append(np.cumsum(is_run_start(masks, fingerprints & masks)), 0)
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(fingerprints))
    offset = 1
    while len(left := left[bucket_ids[left] == bucket_ids[left + offset]]):
        matches = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        roots = _union_sets(roots, node_idx[matches], node_idx[matches + offset])
        offset += 1
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "neighbour": nodes[roots[has_parent]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets with vectorized union-find. ``roots`` maps each node to its set's smallest member."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
