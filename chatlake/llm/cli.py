"""Apply one training-data operator to a Parquet table or a web archive. The output folder must not exist yet."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chatlake.llm.decontamination import remove_contamination, find_contamination
from chatlake.llm.html_extraction import extract_main_text, fit_extractor
from chatlake.llm.language_id import (
    fit_language_model,
    identify_languages,
    label_language_spans,
)
from chatlake.llm.licenses import scan_licenses
from chatlake.llm.line_dedup import deduplicate_lines
from chatlake.llm.packing import (
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    VOCABULARY,
    assemble_sequences,
    pack_pieces,
)
from chatlake.llm.quality import fit_quality_model, score_quality, add_rule_statistics
from chatlake.llm.simhash import drop_near_duplicates
from chatlake.llm.substring_dedup import deduplicate_substrings
from chatlake.llm.tokens import load_tokenizer, tokenize_into_pieces
from chatlake.llm.warc import read_warc, write_warc
from chatlake.llm.warc_derivatives import derive_records
from chatlake.session import build_session
from chatlake.storage.workspace import materialize


def main(argv: Sequence[str] | None = None) -> None:
    """Read the input, apply the command's operator and write the output."""
    options = _build_parser().parse_args(argv)
    input_df = options.read(build_session(options.master), options.input)
    options.write(options.operator(input_df, options), options.output)


def _derive_warc(records: DataFrame, options: Namespace) -> DataFrame:
    """Convert WARC response records to metadata and plain-text WARC files, skipping corrupt records."""
    return derive_records(records)


def _extract_text(pages: DataFrame, options: Namespace) -> DataFrame:
    """Replace each page's HTML with its main text."""
    extractor = (
        fit_extractor(_read_table(pages.sparkSession, options.labelled))
        if options.labelled
        else None
    )
    return extract_main_text(pages, extractor).drop("html")


def _identify_languages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add each document's language and its score."""
    model = fit_language_model(
        _read_table(docs.sparkSession, options.labelled or options.input)
    )
    return identify_languages(
        label_language_spans(docs, model) if options.spans else docs, model
    )


def _judge_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add each document's rule statistics, its anomaly score and whether it should be kept."""
    statistics = materialize(add_rule_statistics(docs), "rule-statistics")
    return score_quality(
        statistics,
        fit_quality_model(statistics, _read_table(docs.sparkSession, options.labels)),
    )


def _scan_licenses(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add the license notices found in each document, with their spans."""
    return scan_licenses(docs)


def _dedup_lines(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove runs of lines that duplicate earlier ones in the corpus."""
    return deduplicate_lines(docs, options.min_run)


def _dedup_substrings(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add the spans duplicated from an earlier document, and the bytes left after removing them."""
    return deduplicate_substrings(docs, options.window)


def _drop_near_duplicates(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document per cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, max_distance=options.max_distance)


def _decontaminate(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove benchmark passages from the texts and add the ids of the matching items."""
    benchmark = _read_table(docs.sparkSession, options.benchmark)
    return remove_contamination(find_contamination(docs, benchmark, options.window))


def _pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences of token ids."""
    tokenizer = load_tokenizer(options.vocabulary, options.tokenizer_dir)
    pieces = tokenize_into_pieces(docs, tokenizer, options.end_id, options.length)
    return assemble_sequences(pack_pieces(pieces, options.length))


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _write_table(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chatlake.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, operator: Callable[[DataFrame, Namespace], DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=operator.__doc__, description=operator.__doc__
        )
        subparser.add_argument("--input", required=True)
        subparser.add_argument("--output", required=True)
        subparser.set_defaults(operator=operator, read=_read_table, write=_write_table)
        return subparser

    add_command("derive-warc", _derive_warc).set_defaults(
        read=read_warc, write=write_warc
    )
    add_command("extract-text", _extract_text).add_argument(
        "--labelled", help="pages with html and known main text"
    )
    languages = add_command("identify-languages", _identify_languages)
    languages.add_argument(
        "--labelled", help="rows with text and lang to learn from; by default the input"
    )
    languages.add_argument(
        "--spans",
        action="store_true",
        help="also add the runs of bytes in each language",
    )
    add_command("judge-quality", _judge_quality).add_argument(
        "--labels", required=True, help="doc_id and quality 0 or 1"
    )
    add_command("scan-licenses", _scan_licenses)
    add_command("dedup-lines", _dedup_lines).add_argument(
        "--min-run", type=int, default=1, help="in lines"
    )
    add_command("dedup-substrings", _dedup_substrings).add_argument(
        "--window", type=int, default=50, help="in bytes"
    )
    near_duplicates = add_command("drop-near-duplicates", _drop_near_duplicates)
    near_duplicates.add_argument("--max-distance", type=int, default=3, help="in bits")
    decontaminate = add_command("decontaminate", _decontaminate)
    decontaminate.add_argument(
        "--benchmark", required=True, help="the test items: item_id and text"
    )
    decontaminate.add_argument("--window", type=int, default=10, help="in words")
    pack = add_command("pack", _pack)
    pack.add_argument(
        "--vocabulary", default=VOCABULARY, help="a file of the tokenizers library"
    )
    pack.add_argument(
        "--tokenizer-dir", help="its folder; by default that in TOKENIZER_DIR"
    )
    pack.add_argument(
        "--end-id",
        type=int,
        default=END_OF_DOCUMENT,
        help="the id that follows each document",
    )
    pack.add_argument(
        "--length", type=int, default=SEQUENCE_LENGTH, help="of a sequence, in tokens"
    )
    return parser
