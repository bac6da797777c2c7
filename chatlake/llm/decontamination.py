"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds a word-level FM-index per shard and searches it for every benchmark
window, so the search does not shuffle documents. The windows are built beforehand in size-bounded blocks, which tasks
write to shared scratch storage. Each block takes one pass over the documents. With multiple blocks, the hits are
materialized and joined back to the documents once.
"""

from dataclasses import dataclass
from functools import cached_property, partial, reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.arrays import (
    to_binary_array,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from chatlake.llm.corpus import read_benchmark, read_documents
from chatlake.llm.fm_index import FMIndex
from chatlake.llm.frames import (
    annotate_batches,
    annotate_rows,
    attach_annotations,
    document_key,
    hash_partition_id,
    compute_partition_count,
    repartition_and_group,
    materialize_step,
    to_utf8_bytes,
)
from chatlake.llm.texts import (
    WORD_NORMALIZATION_TABLE,
    remove_spans,
    find_word_boundaries,
)
from chatlake.sources.folders import resolve_filesystem
from chatlake.storage.datasets import write_parquet
from chatlake.storage.filesystem import Folder
from chatlake.storage.workspace import job_folder

_HIT_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)
_HIT_FIELDS = {"hit_spans": _HIT_SPANS_TYPE, "item_ids": "array<string>"}
# FM-index alphabet: 0 is the shard terminator, followed by these two sentinels and then the word ids.
_DOCUMENT_END, _ABSENT_WORD, _FIRST_WORD = 1, 2, 3
_BLOCK_SCHEMA = (
    "block bigint, vocabulary array<binary>, words array<int>, start array<int>, length array<int>, item array<int>,"
    " item_ids array<string>"
)
# Items are hash-partitioned into groups of several blocks, to limit passes spent on each group's final partial block.
_BLOCKS_PER_GROUP = 4


class _BenchmarkWindows(NamedTuple):
    """One benchmark block: its dictionary-encoded ``words`` and the windows over them."""

    vocabulary: pa.Array
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_ids: list[str | None]


@dataclass
class _BlockFile:
    """A benchmark block file, loaded lazily once per search task. Without a ``path`` the block is empty."""

    system: fs.FileSystem
    path: str | None = None

    @cached_property
    def windows(self) -> _BenchmarkWindows:
        if self.path is None:
            return _build_windows([], 1)
        with self.system.open_input_file(self.path) as file:
            table = pq.ParquetFile(file).read(use_threads=False)
        vocabulary, *int_arrays, item_ids = (
            table[name][0].values for name in _BenchmarkWindows._fields
        )
        return _BenchmarkWindows(
            vocabulary,
            *[values.to_numpy() for values in int_arrays],
            item_ids.to_pylist(),
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Flag every word that is part of a match with ``window`` consecutive words of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window`` is a single window, and a null text has no words. Adds ``n_words``, ``hit_spans`` (maximal runs of
    flagged words, as UTF-8 offsets and word indices), ``item_ids`` (distinct, sorted strings) and ``contaminated``.
    Items with a null id flag words but are not listed. A row's result depends only on its text, so duplicate rows get
    identical results.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    *earlier_blocks, last_block = _write_benchmark_blocks(
        benchmark, window, block_bytes
    )
    earlier_hits = []
    for block in earlier_blocks:
        annotated = _mark_contamination(
            _join_hits(docs.select(document_key(), "text"), []), block
        )
        earlier_hits.append(
            materialize_step(
                annotated.filter("contaminated").select("key", *_HIT_FIELDS), "hits"
            )
        )
    return _mark_contamination(_join_hits(docs, earlier_hits), last_block)


def remove_contamination(docs: DataFrame) -> DataFrame:
    """Remove the ``hit_spans`` added by ``find_contamination`` from each ``text``. A null text becomes empty."""

    def remove_hits(text: bytes, spans: list[dict]) -> tuple[bytes]:
        return (remove_spans(text, [(span["start"], span["end"]) for span in spans]),)

    cleaned = annotate_rows(
        docs, remove_hits, "text binary", to_utf8_bytes("text"), "hit_spans"
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match ten-word benchmark windows, and summarize the matching items."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return find_contamination(docs, read_benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.aggregate(
            "hit_spans.n_words", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _join_hits(docs: DataFrame, hit_dfs: list[DataFrame]) -> DataFrame:
    """Aggregate the hits per document and join them to ``docs``. Documents without hits get nulls."""
    if not hit_dfs:
        return docs.withColumns(
            {name: F.lit(None).cast(sql_type) for name, sql_type in _HIT_FIELDS.items()}
        )
    agg_exprs = [F.flatten(F.collect_set(name)).alias(name) for name in _HIT_FIELDS]
    return attach_annotations(
        docs, reduce(DataFrame.union, hit_dfs).groupBy("key").agg(*agg_exprs)
    )


def _mark_contamination(docs: DataFrame, block: _BlockFile) -> DataFrame:
    schema = f"n_words bigint, hit_spans {_HIT_SPANS_TYPE}, item_ids array<string>"
    annotated = annotate_batches(
        docs, partial(_search_shard, block), schema, to_utf8_bytes("text"), *_HIT_FIELDS
    )
    return annotated.withColumn("contaminated", F.size("hit_spans") > 0)


def _write_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> list[_BlockFile]:
    """Build the windows on executors and write them in blocks. An empty benchmark yields one empty block.

    Items are never split: a block holds at most ``block_bytes`` of text, or a single oversized item.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    )
    num_groups = compute_partition_count(
        items.agg(F.sum(F.length("text") + 1)).first()[0],
        _BLOCKS_PER_GROUP * block_bytes,
    )

    def build_blocks(group: pa.Table) -> pa.Table:
        blocks = []
        for block_idx, batch in enumerate(
            iter_batch_slices(
                pc.binary_length(group["text"]).to_numpy() + 1, block_bytes
            )
        ):
            windows = _build_windows(
                list(
                    zip(
                        group["item_id"][batch].to_pylist(),
                        group["text"][batch].to_pylist(),
                    )
                ),
                window,
            )
            arrays = windows._asdict() | {
                "item_ids": pa.array(windows.item_ids, pa.string())
            }
            row = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            }
            blocks.append(
                pa.table(
                    {"block": [block_idx * num_groups + group["group"][0].as_py()]}
                    | row
                )
            )
        return pa.concat_tables(blocks)

    # Deduplicate first: duplicate items add no hits and would all hash to the same group, causing skew.
    bucketed_items = items.distinct().withColumn(
        "group", hash_partition_id(num_groups, "item_id", "text")
    )
    folder = job_folder(spark, "windows")
    write_parquet(
        repartition_and_group(bucketed_items, "group").applyInArrow(
            build_blocks, _BLOCK_SCHEMA
        ),
        folder,
        ["block"],
        rebalance=False,
    )
    filesystem, root = resolve_filesystem(spark, folder)
    paths = Folder(spark, folder).matches("block=*/*.parquet")
    return [_BlockFile(filesystem, f"{root}/{path}") for path in paths] or [
        _BlockFile(filesystem)
    ]


def _split_words(
    texts: list[bytes],
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the dictionary-encoded words, per-text word offsets, and each word's start and end within its text."""
    normalized = b" ".join(texts).translate(WORD_NORMALIZATION_TABLE)
    starts, ends = find_word_boundaries(normalized)
    words = to_binary_array(
        normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    word_offsets = np.searchsorted(starts, text_offsets)
    base_offsets = np.repeat(text_offsets[:-1], np.diff(word_offsets))
    return words, word_offsets, starts - base_offsets, ends - base_offsets


def _build_windows(
    block: list[tuple[str | None, bytes]], window: int
) -> _BenchmarkWindows:
    words, word_offsets, _, _ = _split_words([text for _, text in block])
    word_counts = np.diff(word_offsets)
    window_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
    )
    item_idx = np.repeat(np.arange(len(block), dtype=np.int32), window_counts)
    start = concat_ranges(word_offsets[:-1], window_counts).astype(np.int32)
    length = np.minimum(word_counts, window).astype(np.int32)[item_idx]
    return _BenchmarkWindows(
        words.dictionary,
        words.indices.to_numpy(),
        start,
        length,
        item_idx,
        [item_id for item_id, _ in block],
    )


def _search_shard(
    block: _BlockFile,
    texts: list[bytes],
    known_spans: list[list[dict] | None],
    known_items: list[list[str] | None],
) -> list[tuple]:
    """Search a shard for one block's windows and merge the matches with each document's existing hits."""
    windows = block.windows
    words, word_offsets, word_start, word_end = _split_words(texts)
    symbols = np.insert(
        words.indices.to_numpy() + _FIRST_WORD, word_offsets[1:], _DOCUMENT_END
    )
    symbol_offsets = word_offsets + np.arange(len(word_offsets))
    index = FMIndex(symbols, len(words.dictionary) + _FIRST_WORD)

    shard_word_ids = (
        pc.index_in(windows.vocabulary, words.dictionary)
        .fill_null(_ABSENT_WORD - _FIRST_WORD)
        .to_numpy()
    )
    first_row, count = index.search(
        shard_word_ids[windows.words] + _FIRST_WORD, windows.start, windows.length
    )
    matched = np.flatnonzero(count)
    # Windows with the same FM-index range and length are the same phrase, so deduplicate before locating them.
    keys = first_row[matched] << 32 | windows.length[matched]
    _, unique_idx, window_to_phrase = np.unique(
        keys, return_index=True, return_inverse=True
    )
    phrases = matched[unique_idx]
    phrase_ids = np.repeat(np.arange(len(phrases)), count[phrases])
    starts = index.locate(concat_ranges(first_row[phrases], count[phrases]))
    rows = np.searchsorted(symbol_offsets, starts, "right") - 1

    items_by_phrase = [set() for _ in phrases]
    for phrase_id, item_idx in zip(
        window_to_phrase.tolist(), windows.item[matched].tolist()
    ):
        items_by_phrase[phrase_id].add(windows.item_ids[item_idx])
    items_by_doc = [set(item_ids or ()) for item_ids in known_items]
    for row, phrase_id in set(zip(rows.tolist(), phrase_ids.tolist())):
        items_by_doc[row] |= items_by_phrase[phrase_id]

    known_hits = [
        (offset + hit["first_word"], hit["n_words"])
        for offset, hits in zip(symbol_offsets, known_spans)
        for hit in hits or ()
    ]
    hits = np.concatenate(
        [
            np.stack([starts, windows.length[phrases][phrase_ids]], 1),
            np.array(known_hits, int).reshape(-1, 2),
        ]
    )
    starts, ends = merge_spans(hits[:, 0], hits.sum(axis=1))
    spans = [[] for _ in texts]
    for row, start, end in zip(
        np.searchsorted(symbol_offsets, starts, "right") - 1, starts, ends
    ):
        spans[row].append(
            (
                word_start[start - row],
                word_end[end - row - 1],
                start - symbol_offsets[row],
                end - start,
            )
        )
    return list(
        zip(
            np.diff(word_offsets).tolist(),
            spans,
            [sorted(item_ids - {None}) for item_ids in items_by_doc],
        )
    )


_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, words[start + 1 : start + size] AS phrase
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS start FROM items WHERE size > 0)
), places AS (
    SELECT doc, place, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) ahead
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT doc, item_id, unnest(range(place, place + len(phrase))) AS place
    FROM (SELECT doc, place, ahead[: unnest((SELECT list(DISTINCT size) FROM items))] AS phrase FROM places)
    JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc)
GROUP BY doc, doc_id, n_words
"""
