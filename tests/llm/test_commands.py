"""End-to-end tests for each CLI command. All texts and records are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from chatlake.llm.cli import main
from chatlake.llm.packing import END_OF_DOCUMENT, VOCABULARY
from chatlake.llm.tokens import load_tokenizer
from chatlake.llm.warc import build_record, headers_to_dict, parse_record, read_warc
from tests.llm.corpora import random_text, write_corpus

TEXT = "\n".join(random_text(seed, 20) for seed in range(4))
LICENSE_NOTICE = "Released under the MIT License."
DOCUMENTS = [(1, TEXT, "xx"), (2, TEXT, "xx"), (3, LICENSE_NOTICE, None)]
PAGE = f"<nav><a>Home</a></nav><article><p>{random_text(1, 40)}</p></article>"


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a command on a table and returns the output rows sorted by the first column."""
    tables = {
        "benchmark": [(7, "mit license")],
        "labels": [(1, 1)],
        "pages": [(1, PAGE)],
    }
    write_corpus(tmp_path, documents=DOCUMENTS, **tables)

    def run_command(command, *options, table="documents"):
        output_dir = f"{tmp_path}/{command}"
        main(
            [
                command,
                "--input",
                f"{tmp_path}/{table}.parquet",
                "--output",
                output_dir,
                *map(str, options),
            ]
        )
        return spark.read.parquet(output_dir).orderBy(1).collect()

    return run_command


def test_line_substring_and_near_dedup_commands(answer):
    assert [row.text for row in answer("dedup-lines", "--min-run", 4)] == [
        TEXT,
        "",
        LICENSE_NOTICE,
    ]
    assert [row.kept_bytes.decode() for row in answer("dedup-substrings")] == [
        TEXT,
        "",
        LICENSE_NOTICE,
    ]
    assert answer("drop-near-duplicates") == [DOCUMENTS[0], DOCUMENTS[2]]


def test_license_quality_and_language_commands(answer, tmp_path):
    assert [
        {notice.label for notice in row.notices} for row in answer("scan-licenses")
    ] == [set(), set(), {"mit"}]
    assert [
        row.kept
        for row in answer("judge-quality", "--labels", tmp_path / "labels.parquet")
    ] == [True, True, False]
    last_row = answer("identify-languages", "--spans")[-1]
    assert (last_row.lang_pred, last_row.language_spans) == (
        "xx",
        [(0, len(LICENSE_NOTICE), "xx")],
    )


def test_decontaminate_removes_benchmark_passages_and_does_not_overwrite_output(
    answer, tmp_path
):
    args = "decontaminate", "--benchmark", tmp_path / "benchmark.parquet"
    cleaned = [(row.text, row.item_ids) for row in answer(*args)]
    assert cleaned == [(TEXT, []), (TEXT, []), ("Released under the .", ["7"])]
    with pytest.raises(AnalysisException, match="already exists"):
        answer(*args)


def test_pack_preserves_all_tokens(answer):
    sequences = [
        np.frombuffer(row.ids, "<u4").tolist() for row in answer("pack", "--length", 64)
    ]
    encodings = load_tokenizer(VOCABULARY).encode_batch(
        [text for _, text, _ in DOCUMENTS], add_special_tokens=False
    )
    expected = [
        token for encoding in encodings for token in [*encoding.ids, END_OF_DOCUMENT]
    ]
    assert sorted(token for sequence in sequences for token in sequence) == sorted(
        expected
    )
    assert max(map(len, sequences)) == 64


def test_extract_text_returns_main_content(answer):
    assert answer("extract-text", table="pages") == [(1, None, random_text(1, 40))]


def test_derive_warc_writes_metadata_and_conversion_records(spark, tmp_path):
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hello</p>"
    headers = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:made-up:1>")]
    (tmp_path / "crawl.warc").write_bytes(build_record(headers, response))
    main(
        [
            "derive-warc",
            "--input",
            f"{tmp_path}/crawl.warc",
            "--output",
            f"{tmp_path}/derived",
        ]
    )
    metadata, conversion = [
        parse_record(row.record)
        for row in read_warc(spark, f"{tmp_path}/derived").collect()
    ]
    assert (
        headers_to_dict(metadata.headers)["warc-refers-to"] == "<urn:made-up:1>"
        and conversion.block == b"Hello"
    )
