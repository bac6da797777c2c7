"""Deduplicate runs of lines across the corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each run of ``min_run`` lines is fingerprinted by the minimum hash of its line n-grams, so identical runs always
share a fingerprint. Only positions with a repeated fingerprint are extended, in both directions, to the runs that
selected it. Each of those runs is compared only with its earliest occurrence rather than pairwise, so even a passage
shared by a third of the corpus costs one comparison per copy.
"""

from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chatlake.llm.arrays import merge_spans
from chatlake.llm.corpus import read_documents
from chatlake.llm.frames import (
    annotate_rows,
    attach_annotations,
    document_key,
    materialize_step,
    to_utf8_bytes,
)
from chatlake.llm.texts import SPANS_TYPE
from chatlake.scaling.skew import HotKeys

_FINGERPRINTS_SCHEMA = "fingerprints array<struct<fingerprint: bigint, position: int, reach: int, context: array<bigint>>>"


def deduplicate_lines(
    docs: DataFrame, min_run: int = 1, gram: int | None = None
) -> DataFrame:
    """Remove every line in a run of ``min_run`` lines that duplicates an earlier run.

    By default every duplicate line is removed, since a single line may be a whole paragraph. ``gram``, the n-gram
    size in lines, does not affect the result and defaults to half of ``min_run``, rounded up.

    Occurrences are ordered by document id, then by position. Lines are split on ``\\n`` and compared by a 64-bit
    hash, ignoring surrounding whitespace. Blank lines do not count toward a run and are removed only between two
    removed lines. Replaces ``text`` and adds ``n_lines``, ``n_removed`` and the ``removed_lines`` ranges.

    A null text stays null and, like an empty text, has no lines. Rows with the same id and text get the same result,
    and different texts that share an id are ordered by hash. Rows with a null id are excluded from matching.
    """
    gram = (min_run + 1) // 2 if gram is None else gram
    if not 1 <= gram <= min_run:
        raise ValueError("gram must be between 1 and min_run lines")
    texts = docs.filter(F.col("doc_id").isNotNull()).select(document_key(), "text")
    winnowed = annotate_rows(
        texts,
        partial(_winnow, min_run=min_run, gram=gram),
        _FINGERPRINTS_SCHEMA,
        to_utf8_bytes("text"),
    )
    fingerprints = materialize_step(
        winnowed.select("key", F.inline("fingerprints")), "fingerprints"
    )
    duplicates_by_doc = (
        _find_duplicate_runs(fingerprints, min_run)
        .groupBy("key")
        .agg(F.collect_set("start").alias("removed_lines"))
    )

    schema = (
        f"text binary, n_lines bigint, n_removed bigint, removed_lines {SPANS_TYPE}"
    )
    input_cols = to_utf8_bytes("text"), "removed_lines", F.col("text").isNull()
    deduplicated = annotate_rows(
        attach_annotations(docs, duplicates_by_doc),
        partial(_delete_runs, min_run=min_run),
        schema,
        *input_cols,
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text and removal counts after corpus-wide line deduplication."""
    deduplicated = deduplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_runs = F.size("removed_lines").cast("bigint").alias("n_runs")
    return deduplicated.select("doc_id", "n_lines", "n_removed", n_runs, "text")


def _winnow(text: bytes, min_run: int, gram: int) -> tuple[list[tuple]]:
    """Return each selected n-gram with the line hashes of all runs that select it.

    ``reach`` is the number of lines those runs extend to the left of the n-gram.
    """
    lines = [stripped for line in text.split(b"\n") if (stripped := line.strip())]
    hashes = np.array([xxh3_64_intdigest(line) for line in lines], np.uint64).view(
        np.int64
    )
    ngrams = [
        xxh3_64_intdigest(hashes[i : i + gram].tobytes()) >> 1
        for i in range(len(lines) - gram + 1)
    ]

    def find_min_position(start: int) -> int:
        return min(
            reversed(range(start, start + min_run - gram + 1)), key=ngrams.__getitem__
        )

    fingerprints = []
    for pos, runs in groupby(range(len(lines) - min_run + 1), find_min_position):
        starts = list(runs)
        fingerprints.append(
            (
                ngrams[pos],
                pos,
                pos - starts[0],
                hashes[starts[0] : starts[-1] + min_run],
            )
        )
    return (fingerprints,)


def _find_duplicate_runs(fingerprints: DataFrame, min_run: int) -> DataFrame:
    """Return the document ``key`` and ``start`` of every run of ``min_run`` lines that duplicates an earlier run."""
    hot_keys = HotKeys.of(fingerprints, "fingerprint")
    repeated = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    candidate_runs = (
        hot_keys.join(fingerprints, repeated, ["fingerprint"], "left_semi")
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.size("context") - min_run))
        )
        .select(
            "fingerprint",
            F.slice("context", F.col("shift") + 1, min_run).alias("run"),
            F.struct(
                "key",
                (F.col("position") - F.col("reach") + F.col("shift")).alias("start"),
            ).alias("place"),
        )
    )
    candidate_runs = materialize_step(candidate_runs, "extensions")
    first_occurrences = candidate_runs.groupBy("fingerprint", "run").agg(
        F.min("place").alias("earliest")
    )
    matched = hot_keys.join(candidate_runs, first_occurrences, ["fingerprint", "run"])
    return matched.filter(F.col("place") > F.col("earliest")).select("place.*")


def _delete_runs(
    text: bytes, starts: list[int] | None, is_null: bool, min_run: int
) -> tuple:
    lines = text.split(b"\n") if text else []
    if not starts:
        return None if is_null else text, len(lines), 0, []
    nonblank_indices = np.flatnonzero([bool(line.strip()) for line in lines])
    span_starts, span_ends = merge_spans(np.array(starts), np.array(starts) + min_run)
    runs = list(
        zip(
            nonblank_indices[span_starts].tolist(),
            (nonblank_indices[span_ends - 1] + 1).tolist(),
        )
    )
    removed_indices = {index for run in runs for index in range(*run)}
    retained_lines = [
        line for index, line in enumerate(lines) if index not in removed_indices
    ]
    return b"\n".join(retained_lines), len(lines), len(removed_indices), runs


# Valid only if no two distinct texts share an id, because their order depends on a Spark-specific hash.
DEDUPLICATED_LINES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id) AS doc, *, string_split(nullif(text, ''), chr(10)) AS parts
    FROM (SELECT DISTINCT doc_id, text FROM documents)
), lines AS (
    SELECT doc, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM texts
), judged AS (
    SELECT doc, number, row_number() OVER (PARTITION BY bare ORDER BY doc, number) > 1 AS repeats
    FROM (SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare FROM lines)
    WHERE bare <> '' AND doc_id IS NOT NULL
), marked AS (
    SELECT doc, number, line,
           last_value(repeats IGNORE NULLS) OVER (PARTITION BY doc ORDER BY number) IS TRUE
           AND last_value(repeats IGNORE NULLS) OVER (PARTITION BY doc ORDER BY number DESC) IS TRUE AS gone
    FROM lines LEFT JOIN judged USING (doc, number)
), cleaned AS (
    SELECT doc, count(*) AS n_lines, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_runs,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT gone), '') AS kept
    FROM (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc ORDER BY number) AS opens FROM marked)
    GROUP BY doc
)
SELECT given.doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       coalesce(n_runs, 0) AS n_runs, coalesce(kept, given.text) AS text
FROM documents given
JOIN texts ON given.doc_id IS NOT DISTINCT FROM texts.doc_id AND given.text IS NOT DISTINCT FROM texts.text
LEFT JOIN cleaned USING (doc)
"""
