"""Exact substring deduplication across documents, using a suffix array per corpus shard.

A corpus-wide suffix array is too large for one task, so passages are first sharded to co-locate identical windows:

1. Every window has an anchor (see ``anchors``). If no other document has that anchor, the window is not a duplicate.
2. The remaining windows are merged into passages and sharded by *source*: the earliest section with their anchor.
3. Each shard's suffix array makes identical windows adjacent, and only the earliest document's copies are kept.

Oversized shards are split, with the source replicated to every part. Windows that remain unmatched are then
compared across parts. Hashes are only used for partitioning: every removal is based on an exact byte match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.anchors import (
    MIN_WINDOW,
    AnchorRuns,
    find_anchor_runs,
    sliding_uint64_words,
    sliding_min,
    covering_word_offsets,
)
from chatlake.llm.arrays import (
    to_binary_array,
    is_run_start,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from chatlake.llm.corpus import read_documents
from chatlake.llm.frames import (
    annotate_rows,
    attach_annotations,
    document_key,
    hash_partition_id,
    compute_partition_count,
    repartition_and_group,
    materialize_step,
    to_utf8_bytes,
    deduplicate_hot_ids,
)
from chatlake.llm.suffix_array import build_suffix_array
from chatlake.llm.texts import SPANS_TYPE, remove_spans
from chatlake.scaling.skew import HotKeys, broadcast_if_small
from chatlake.session import shuffle_partitions

SECTION_BYTES = 16 << 10
SHARD_BYTES = 96 << 10
BLOCK_BYTES = 4 << 20

_HASH_BATCH_SIZE = 64 << 10
_KEY = "key struct<doc_id: bigint, variant: bigint>"
_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "variant": pa.int64()})
# A posting pairs an anchor with a section that contains it; ``tag`` distinguishes sections of the same document.
_POSTING_DTYPE = np.dtype([("anchor", "<u8"), ("doc_id", "<i8"), ("tag", "<i2")])


def deduplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs in a document with a smaller id.

    Adds ``removed_spans`` (merged spans as UTF-8 byte offsets) and ``kept_bytes``, which may begin or end
    mid-character. Substrings never cross document boundaries and are matched against the original input. Null text
    is treated as empty. Duplicates within a document or between rows with the same id are kept, and rows with a
    null id are excluded from matching.
    """
    if not MIN_WINDOW <= window <= SECTION_BYTES:
        raise ValueError(
            f"window must be between {MIN_WINDOW} and {SECTION_BYTES} bytes"
        )
    passages = materialize_step(
        _find_shared_passages(deduplicate_hot_ids(docs), window), "passages"
    )
    runs = _group_into_shards(passages).applyInArrow(
        lambda shard: _match_shard(shard, window),
        f"{_KEY}, start bigint, end bigint, unmatched binary",
    )
    runs = materialize_step(runs, "matches")
    matched = runs.filter(F.col("unmatched").isNull()).drop("unmatched")
    spans = matched.unionByName(
        _match_across_parts(runs.filter(F.col("unmatched").isNotNull()), window)
    )
    spans_by_doc = spans.groupBy("key").agg(
        F.collect_list(F.array("start", "end")).alias("removed_spans")
    )
    fields = f"removed_spans {SPANS_TYPE}, kept_bytes binary"
    return annotate_rows(
        attach_annotations(docs, spans_by_doc),
        _merge_and_remove_spans,
        fields,
        to_utf8_bytes("text"),
        "removed_spans",
    )


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50+ bytes of an earlier one, with a SHA-256 of the kept bytes."""
    return deduplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        (F.length(to_utf8_bytes("text")) - F.length("kept_bytes"))
        .cast("bigint")
        .alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _find_shared_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return the passages whose anchors occur in multiple documents, each with its sharding key, ``source``.

    Sections are hash-partitioned into blocks. A block emits at most two postings per anchor, regardless of frequency.
    """
    num_blocks = compute_partition_count(
        docs.agg(F.sum(F.octet_length("text"))).first()[0], BLOCK_BYTES
    )
    num_blocks = max(num_blocks, docs.sparkSession.sparkContext.defaultParallelism)
    sections = _split_into_sections(docs, window).withColumn(
        "block", hash_partition_id(num_blocks, "key", "start")
    )
    sections = sections.repartition(
        shuffle_partitions(docs.sparkSession), "block"
    ).distinct()
    postings = sections.groupBy("block").applyInArrow(
        lambda block: _emit_anchor_postings(block, window, num_blocks),
        "bucket bigint, holdings binary, block bigint",
    )
    sources = postings.groupBy("bucket").applyInArrow(
        _find_sources, "asker bigint, holdings binary"
    )
    return (
        sections.toDF(*sections.columns)
        .groupBy("block")
        .cogroup(sources.groupBy("asker"))
        .applyInArrow(
            lambda block, block_sources: _build_passages(block, block_sources, window),
            f"{_KEY}, start bigint, passage binary, source bigint, is_source boolean",
        )
    )


def _split_into_sections(docs: DataFrame, window: int) -> DataFrame:
    """Split documents into overlapping sections of bounded size, so that each window belongs to exactly one."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        document_key(), to_utf8_bytes("text").alias("text")
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.length("text") - window, F.lit(SECTION_BYTES))
    )
    return (
        texts.filter(F.length("text") >= window)
        .withColumn("start", starts)
        .select(
            "key",
            "start",
            hash_partition_id(1 << 15, "key", "start").cast("smallint").alias("tag"),
            F.substring("text", F.col("start") + 1, SECTION_BYTES + window - 1).alias(
                "text"
            ),
        )
    )


def _find_block_anchor_runs(
    block: pa.Table, window: int
) -> tuple[np.ndarray, AnchorRuns]:
    """Return the section row index of each anchor run in a block, and the runs with section-relative offsets."""

    def iter_run_batches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        sizes = np.array([len(text) for text in texts])
        for batch in iter_batch_slices(sizes, _HASH_BATCH_SIZE):
            offsets = lengths_to_offsets(sizes[batch])
            start, stop, anchor = find_anchor_runs(
                b"".join(texts[batch]), offsets, window
            )
            rows = np.searchsorted(offsets, start, "right") - 1
            yield rows + batch.start, start - offsets[rows], stop - offsets[
                rows
            ], anchor

    rows, *columns = map(
        np.concatenate, zip(*iter_run_batches(block["text"].to_pylist()))
    )
    return rows, AnchorRuns(*columns)


def _build_postings(
    block: pa.Table, rows: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    postings = np.empty(len(rows), _POSTING_DTYPE)
    postings["anchor"] = anchors
    postings["doc_id"] = block.flatten()["key.doc_id"].to_numpy()[rows]
    postings["tag"] = block["tag"].to_numpy()[rows]
    return postings


def _aggregate_postings_by_anchor(
    holdings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct anchor's earliest posting and maximum document id, and each posting's anchor index."""
    order = np.argsort(holdings["anchor"])
    holdings = holdings.take(order)
    is_start = is_run_start(holdings["anchor"])
    starts = np.flatnonzero(is_start)
    sorted_anchor_idx = np.cumsum(is_start) - 1
    earliest = holdings.take(starts)
    earliest["doc_id"] = np.minimum.reduceat(holdings["doc_id"], starts)
    is_earliest = holdings["doc_id"] == earliest["doc_id"][sorted_anchor_idx]
    earliest["tag"] = np.maximum.reduceat(
        np.where(is_earliest, holdings["tag"], -1), starts
    )
    anchor_idx = np.empty_like(sorted_anchor_idx)
    anchor_idx[order] = sorted_anchor_idx
    return earliest, np.maximum.reduceat(holdings["doc_id"], starts), anchor_idx


def _emit_anchor_postings(block: pa.Table, window: int, num_buckets: int) -> pa.Table:
    rows, runs = _find_block_anchor_runs(block, window)
    earliest, max_doc_ids, _ = _aggregate_postings_by_anchor(
        _build_postings(block, rows, runs.anchor)
    )
    is_shared = max_doc_ids != earliest["doc_id"]
    latest = earliest[is_shared]
    latest["doc_id"] = max_doc_ids[is_shared]
    postings = np.concatenate([earliest, latest])
    packed = _pack_postings(
        postings,
        "bucket",
        (postings["anchor"] % np.uint64(num_buckets)).astype(np.int64),
    )
    return packed.append_column("block", pa.repeat(block["block"][0], len(packed)))


def _find_sources(bucket: pa.Table) -> pa.Table:
    """For each block, return the earliest posting of each of its anchors that occurs in multiple documents."""
    payloads = bucket["holdings"].to_pylist()
    block_ids = np.repeat(
        bucket["block"].to_numpy(),
        [len(payload) // _POSTING_DTYPE.itemsize for payload in payloads],
    )
    earliest, max_doc_ids, anchor_idx = _aggregate_postings_by_anchor(
        np.frombuffer(b"".join(payloads), _POSTING_DTYPE)
    )
    is_shared = (max_doc_ids != earliest["doc_id"])[anchor_idx]
    return _pack_postings(
        earliest.take(anchor_idx[is_shared]), "asker", block_ids[is_shared]
    )


def _pack_postings(
    holdings: np.ndarray, name: str, shuffle_keys: np.ndarray
) -> pa.Table:
    """Pack postings into one row per shuffle key, so the shuffle moves a few large rows instead of one per anchor."""
    order = np.argsort(shuffle_keys)
    starts = np.flatnonzero(is_run_start(shuffle_keys[order]))
    packed = to_binary_array(
        holdings.take(order).tobytes(),
        np.append(starts, len(order)) * _POSTING_DTYPE.itemsize,
    )
    return pa.table({name: shuffle_keys[order[starts]], "holdings": packed})


def _build_passages(block: pa.Table, block_sources: pa.Table, window: int) -> pa.Table:
    """Merge adjacent anchor runs with the same source into passages."""
    rows, runs = _find_block_anchor_runs(block, window)
    source_postings = np.frombuffer(
        b"".join(block_sources["holdings"].to_pylist()), _POSTING_DTYPE
    )
    posting_idx = (
        pc.index_in(runs.anchor, pa.array(source_postings["anchor"]))
        .fill_null(-1)
        .to_numpy()
    )
    rows, start, stop, anchor, posting_idx = (
        column[posting_idx >= 0] for column in (rows, *runs, posting_idx)
    )
    source_ids = _section_id(source_postings)[posting_idx]
    is_start = is_run_start(rows, source_ids)
    is_start[1:] |= start[1:] != stop[:-1]
    rows, start, end, source_ids = (
        rows[is_start],
        start[is_start],
        stop[np.roll(is_start, -1)] + window - 1,
        source_ids[is_start],
    )
    texts = block["text"].to_pylist()
    return pa.table(
        {
            "key": block["key"].take(rows).cast(_KEY_TYPE),
            "start": block["start"].to_numpy()[rows] + start,
            "passage": pa.array(
                [texts[row][i:j] for row, i, j in zip(rows, start, end)], pa.binary()
            ),
            "source": source_ids,
            "is_source": source_ids
            == _section_id(_build_postings(block, rows, anchor[is_start])),
        }
    )


def _section_id(holdings: np.ndarray) -> np.ndarray:
    return holdings["doc_id"] * 32771 + holdings["tag"]


def _group_into_shards(passages: DataFrame) -> GroupedData:
    """Group passages into shards of about ``SHARD_BYTES``, combining small sources and splitting large ones."""
    total_bytes = F.sum(F.length("passage"))
    large_sources = (
        passages.groupBy("source")
        .agg(F.ceil(total_bytes / SHARD_BYTES).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    num_parts = F.coalesce("parts", F.lit(1))
    assigned_part = F.array(hash_partition_id(num_parts, "key", "start"))
    num_shards = compute_partition_count(
        passages.agg(total_bytes).first()[0], SHARD_BYTES
    )
    sharded = (
        passages.join(
            broadcast_if_small(materialize_step(large_sources, "large-sources")),
            "source",
            "left",
        )
        .withColumn(
            "part",
            F.explode(
                F.when(
                    F.col("is_source"), F.sequence(F.lit(0), num_parts - 1)
                ).otherwise(assigned_part)
            ),
        )
        .select(
            hash_partition_id(num_shards, "source", "part").alias("shard"),
            "key",
            "start",
            "passage",
            ((num_parts > 1) & ~F.col("is_source")).alias("is_split"),
        )
    )
    return repartition_and_group(sharded, "shard")


def _match_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans found in an earlier document of the shard, plus the ``unmatched`` runs of split sources."""
    shard = shard.take(np.argsort(shard.flatten()["key.doc_id"].to_numpy()))
    doc_ids = shard.flatten()["key.doc_id"].to_numpy()
    passages = shard["passage"].to_pylist()
    # Deduplicate passages so each enters the suffix array once, attributed to its earliest document.
    dict_encoded = shard["passage"].combine_chunks().dictionary_encode()
    text_idx = dict_encoded.indices.to_numpy()
    texts = dict_encoded.dictionary.to_pylist()
    offsets = lengths_to_offsets([len(text) for text in texts])
    min_doc_ids = _min_doc_id_per_window(
        b"".join(texts),
        offsets,
        doc_ids[np.unique(text_idx, return_index=True)[1]],
        window,
    )

    window_counts = np.diff(offsets)[text_idx] - window + 1
    rows = np.repeat(np.arange(len(shard)), window_counts)
    positions = np.arange(len(rows)) - lengths_to_offsets(window_counts)[rows]
    matched = min_doc_ids[offsets[text_idx][rows] + positions] < doc_ids[rows]
    is_start = is_run_start(rows, matched)
    rows, start, end, matched = (
        rows[is_start],
        positions[is_start],
        positions[np.roll(is_start, -1)] + window,
        matched[is_start],
    )
    should_emit = matched | shard["is_split"].to_numpy()[rows]
    rows, start, end, matched = (
        rows[should_emit],
        start[should_emit],
        end[should_emit],
        matched[should_emit],
    )
    unmatched = [
        None if is_match else passages[row][i:j]
        for row, i, j, is_match in zip(rows, start, end, matched)
    ]
    passage_starts = shard["start"].to_numpy()[rows]
    return pa.table(
        {
            "key": shard["key"].take(rows).cast(_KEY_TYPE),
            "start": passage_starts + start,
            "end": passage_starts + end,
            "unmatched": pa.array(unmatched, pa.binary()),
        }
    )


def _min_doc_id_per_window(
    text: bytes, offsets: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return the smallest id among the documents containing each window, indexed by the window's offset.

    Only windows that lie within a single passage are compared.
    """
    passage_idx = np.repeat(np.arange(len(doc_ids)), np.diff(offsets))
    words = sliding_uint64_words(text)
    min_doc_ids = doc_ids[passage_idx]
    # A window containing a unique 8-byte word cannot be a duplicate, so only index the text the other windows cover.
    _, word_idx, counts = np.unique(words, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(sliding_min(counts[word_idx] > 1, window - 7))
    candidates = candidates[
        passage_idx[candidates] == passage_idx[candidates + window - 1]
    ]
    span_starts, span_ends = merge_spans(candidates, candidates + window)
    positions = concat_ranges(span_starts, span_ends - span_starts)
    starts = positions[
        build_suffix_array(np.frombuffer(text, np.uint8)[positions].tobytes())
    ]
    starts = starts[np.isin(starts, candidates, kind="table")]
    is_start = is_run_start(
        *[words[starts + shift] for shift in covering_word_offsets(window)]
    )
    min_doc_ids[starts] = np.minimum.reduceat(
        doc_ids[passage_idx[starts]], np.flatnonzero(is_start)
    )[np.cumsum(is_start) - 1]
    return min_doc_ids


def _match_across_parts(runs: DataFrame, window: int) -> DataFrame:
    """Return the windows of unmatched runs that occur in an earlier document in another part of a split shard."""
    windows = runs.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.length("unmatched") - window))
    ).select(
        "key",
        (F.col("start") + F.col("shift")).alias("start"),
        F.substring("unmatched", F.col("shift") + 1, window).alias("window"),
    )
    windows = windows.withColumn("hash", F.xxhash64("window"))
    window_stats = windows.groupBy("hash", "window").agg(
        F.min("key.doc_id").alias("earliest"), F.count("*").alias("copies")
    )
    shared_windows = materialize_step(
        window_stats.filter(F.col("copies") > 1), "shared-windows"
    )
    matched = HotKeys.from_counts(shared_windows, "hash", "copies").join(
        windows, shared_windows, ["hash", "window"]
    )
    duplicates = matched.filter(F.col("key.doc_id") > F.col("earliest"))
    return duplicates.select("key", "start", (F.col("start") + window).alias("end"))


def _merge_and_remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    if not spans:
        return [], text
    starts, ends = merge_spans(*np.array(spans).T)
    merged = list(zip(starts.tolist(), ends.tolist()))
    return merged, remove_spans(text, merged)


REMOVED_BYTES_SQL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
), windows AS (
    SELECT doc, doc_id, start, bytes[start + 1 : start + 50] AS content
    FROM (SELECT *, unnest(range(n_bytes - 49)) AS start FROM texts)
), repeats AS (
    SELECT doc, start
    FROM windows JOIN (SELECT content, min(doc_id) AS earliest FROM windows GROUP BY content) USING (content)
    WHERE doc_id > earliest
), gaps AS (
    SELECT doc, start AS gap_end, lag(start + 50) OVER (PARTITION BY doc ORDER BY start) AS gap_start
    FROM (FROM repeats UNION ALL SELECT doc, n_bytes FROM texts)
), remains AS (
    SELECT doc_id, n_bytes, count(*) - 1 AS n_spans,
           unhex(string_agg(hex(bytes[coalesce(gap_start, 0) + 1 : gap_end]), '' ORDER BY gap_end)) AS kept
    FROM texts JOIN gaps USING (doc)
    WHERE gap_start IS NULL OR gap_start < gap_end OR gap_end = n_bytes
    GROUP BY doc, doc_id, n_bytes
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256 FROM remains
"""
