"""Compare reports that are fully expressible in SQL with their DuckDB reference queries."""

import duckdb
import pytest

from chatlake.llm.decontamination import CONTAMINATION_SQL, contamination_report
from chatlake.llm.line_dedup import DEDUPLICATED_LINES_SQL, line_dedup_report
from chatlake.llm.substring_dedup import REMOVED_BYTES_SQL, substring_dedup_report
from tests.llm.corpora import edge_case_documents, random_text, write_corpus
from tests.support import assert_same_rows

STATEMENTS = {
    contamination_report: CONTAMINATION_SQL,
    line_dedup_report: DEDUPLICATED_LINES_SQL,
    substring_dedup_report: REMOVED_BYTES_SQL,
}


@pytest.fixture
def odd_dir(tmp_path):
    """Write edge-case documents (one text per non-null ID) and short, blank, duplicate and null-ID benchmark items."""
    first_text_by_id = dict(reversed(edge_case_documents()))
    docs = [
        (doc_id, text)
        for doc_id, text in edge_case_documents()
        if doc_id is None or text == first_text_by_id[doc_id]
    ]
    benchmark_items = [
        (10, random_text(1, 12)),
        (9, random_text(2, 3)),
        (9, random_text(2, 3)),
        (None, random_text(4, 12)),
        (3, "AB, ab"),
        (4, None),
    ]
    return write_corpus(tmp_path, documents=docs, benchmark=benchmark_items)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("report", STATEMENTS)
def test_report_matches_reference_sql(spark, request, report, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(STATEMENTS[report]).to_arrow_table()
    assert_same_rows(report(spark, data_dir), expected)
