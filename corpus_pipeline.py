"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the
last preserve their input columns. Outputs are checkpointed as Parquet, so only the failed stage needs to be rerun.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.corpus import read_benchmark, read_documents
from chatlake.llm.decontamination import find_contamination
from chatlake.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    has_letter,
    identify_languages,
    is_held_out,
)
from chatlake.llm.line_dedup import deduplicate_lines
from chatlake.llm.packing import plan_sequences
from chatlake.llm.simhash import drop_near_duplicates
from chatlake.session import build_session
from chatlake.storage.datasets import write_parquet
from chatlake.storage.journal import Journal
from chatlake.storage.workspace import job_folder

log = logging.getLogger(__name__)

# Low enough to keep a document that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has no confidently identified language.

    If there are no ``lang`` labels to train on, skip language identification and keep every text containing a letter.
    """
    model = fit_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        log.warning(
            "No document has a language label to learn from; all texts with a letter are kept"
        )
        return docs.filter(has_letter())
    scored = identify_languages(_nest_original_row(docs), model)
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Update ``n_chars`` and drop documents left blank."""
    has_removed_lines = F.col("n_removed") > 0
    deduplicated = deduplicate_lines(_nest_original_row(docs)).filter(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return deduplicated.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per SimHash near-duplicate group. Blank texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that quote a benchmark item, since the answer is often nearby. Null texts are kept."""
    flagged = find_contamination(
        _nest_original_row(docs), read_benchmark(spark, sf_dir)
    )
    return flagged.filter(~F.col("contaminated")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a 4,096-token sequence. A null text becomes a single end token."""
    return plan_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan for the remaining rows.

    Each stage writes to a subdirectory named after it, under ``output_dir`` or the shared scratch space by default.
    With ``resume``, stages completed by the latest run in ``output_dir`` are reused; the input must be the same.
    """
    docs = read_documents(spark, sf_dir)
    job_dir = job_folder(spark, "pipeline", output_dir)
    progress = Journal(spark, f"{job_dir}/_progress")
    if not (resume and progress.state()):
        progress.put({"input": sf_dir, "finished": []})
    if progress.state()["input"] != sf_dir:
        raise ValueError(
            f"{job_dir} was begun on {progress.state()['input']} and cannot be resumed on {sf_dir}"
        )
    for name, stage in STAGES:
        completed_stages = progress.state()["finished"]
        if name in completed_stages:
            docs = spark.read.parquet(f"{job_dir}/{name}")
        else:
            docs = write_parquet(stage(spark, docs, sf_dir), f"{job_dir}/{name}")
            progress.put({"input": sf_dir, "finished": [*completed_stages, name]})
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and plan its training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder that gets each stage's result"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run finished",
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.output, args.resume)


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in a ``row`` struct so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
