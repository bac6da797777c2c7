"""Tests for skewed corpora in which one duplicated row and null IDs each make up a third of the table."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatlake.llm.decontamination import find_contamination
from chatlake.llm.frames import document_key, join_by_key, deduplicate_hot_ids
from chatlake.llm.line_dedup import deduplicate_lines
from chatlake.llm.quality import (
    UNCALIBRATED_THRESHOLD,
    fit_quality_model,
    score_quality,
    add_rule_statistics,
)
from chatlake.llm.simhash import drop_near_duplicates
from chatlake.llm.substring_dedup import deduplicate_substrings
from chatlake.session import session_settings
from tests.llm.corpora import make_df, random_text, table
from tests.support import physical_plan

COPIES = 100
TEXT = "\n".join(random_text(seed, 20) for seed in "abcd")
OTHERS = [(doc_id, random_text(doc_id, 60)) for doc_id in range(10, 10 + COPIES)]
ROWS = [(1, TEXT), *[(2, TEXT), (None, TEXT)] * COPIES, *OTHERS]


@pytest.fixture
def docs(spark, cluster_like):
    """Build the skewed corpus, adding a map column to cover types that Spark can neither hash nor compare."""
    df = spark.createDataFrame(table("documents", ROWS)).repartition(10)
    return df.withColumn("tags", F.create_map(F.lit("crawl"), F.lit(1)))


def test_join_spreads_hot_ids_across_partitions(spark, docs):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = join_by_key(docs, docs.select(document_key()).distinct(), "inner")
        row_counts = Counter(
            joined.select("key.doc_id", F.spark_partition_id()).collect()
        )
    assert row_counts.total() == len(ROWS) and max(row_counts.values()) <= COPIES / 2


def test_hot_id_rows_are_deduplicated(docs):
    assert Counter(deduplicate_hot_ids(docs).collect()) == Counter(set(ROWS))


def test_line_and_substring_dedup_empty_all_later_duplicates(docs):
    expected = Counter((doc_id, "" if doc_id == 2 else text) for doc_id, text in ROWS)
    assert (
        Counter(deduplicate_lines(docs).select("doc_id", "text").collect()) == expected
    )
    deduplicated = deduplicate_substrings(docs).select(
        "doc_id", F.col("kept_bytes").cast("string")
    )
    assert Counter(deduplicated.collect()) == expected


def test_near_dedup_keeps_one_row_per_group(docs):
    assert sorted(drop_near_duplicates(docs).select("doc_id", "text").collect()) == [
        (1, TEXT),
        *OTHERS,
    ]


def test_every_duplicate_gets_hits_from_all_benchmark_blocks(spark, docs):
    benchmark = make_df(spark, list(enumerate(TEXT.split("\n"))), "benchmark")
    hits = (
        find_contamination(docs, benchmark, block_bytes=1)
        .filter("contaminated")
        .select("hit_spans", "item_ids")
    )
    assert hits.collect() == [
        ([(0, len(TEXT.encode()), 0, 80)], ["0", "1", "2", "3"])
    ] * (2 * COPIES + 1)


def test_quality_label_join_handles_hot_id(spark, docs):
    corrupted_text = F.when(
        F.col("doc_id") == 2, F.regexp_replace("text", " ", "#*%& ")
    ).otherwise(F.col("text"))
    statistics = add_rule_statistics(docs.withColumn("text", corrupted_text))
    model = fit_quality_model(statistics, make_df(spark, [(1, 1), (2, 0)], "labels"))
    assert score_quality(statistics, model).count() == len(ROWS)
    assert model.threshold != UNCALIBRATED_THRESHOLD


def test_texts_are_shuffled_once_without_hot_ids(spark, cluster_like):
    plan = physical_plan(drop_near_duplicates(make_df(spark, OTHERS)))
    assert len(re.findall(r"\) Exchange\nInput .*row#", plan)) == 1
