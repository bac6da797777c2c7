"""Tests for license detection: exact match positions against brute force, and fuzzy matches against known edits."""

import random
from collections import Counter

import pytest

from chatlake.llm.licenses import Notice, license_report, scan_licenses
from tests.llm.corpora import (
    make_df,
    edge_case_documents,
    normalized_words,
    random_text,
    read_table_rows,
    write_corpus,
)

BASELINE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
# Synthetic notices, some deliberately misspelled, mapped to their expected labels.
LABELLED = {
    "MIT-License mit\n\nlicense; Apache_LICENSE": "apache,mit",
    "the GNU Generel Public Licence, version 3": "gpl",
    "GNU Lesser General Public License": "gpl,lgpl",
    "GNU Lesser General Publc License": "lgpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licenced under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    "Licensed under CC BY 4.0.": "cc-by",
    "All rigths reserved": "all-rights-reserved",
    "submit license forms, or omit licenses; émit license": "",
}


def expected_metrics(doc_id, text):
    words = normalized_words(text)
    matches = [
        (pos, BASELINE_PHRASES[phrase])
        for phrase in BASELINE_PHRASES
        for pos in range(len(words))
        if tuple(words[pos : pos + len(phrase)]) == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_report_handles_sample_edge_case_and_misspelled_documents(
    spark, medium_dir, tmp_path
):
    labelled = dict(enumerate(LABELLED, start=5000))
    docs = [*read_table_rows(medium_dir), *edge_case_documents(), *labelled.items()]
    report = license_report(spark, write_corpus(tmp_path, documents=docs)).collect()
    assert Counter(row[:6] for row in report) == Counter(
        expected_metrics(*doc) for doc in docs
    )
    assert {
        labelled[row.doc_id]: row.labels for row in report if row.doc_id in labelled
    } == LABELLED
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in report)


def test_notices_match_only_within_max_edit_distance(spark):
    rng = random.Random(4)
    phrase = "redistribution and use in source"
    docs = []
    for doc_id in range(400):
        chars = list(phrase)
        for pos in rng.sample([1, 4, 7, 10, 13, 16, 20, 27, 30], doc_id % 5):
            chars[pos] = rng.choice(["", "q", chars[pos] + "q"])
        docs.append(
            (
                doc_id,
                f"{random_text(doc_id, 3)} {''.join(chars)} {random_text(-doc_id, 3)}",
            )
        )
    scanned = scan_licenses(make_df(spark, docs), [Notice("bsd", phrase, 3)]).select(
        "doc_id", "notices.edits"
    )
    assert dict(scanned.collect()) == {
        doc_id: [doc_id % 5] if doc_id % 5 <= 3 else [] for doc_id, _ in docs
    }


def test_span_uses_original_byte_offsets(spark):
    text = "Größe… (APACHE -- Licence)."
    (match,) = scan_licenses(make_df(spark, [(1, text)])).first().notices
    assert (text.encode()[match.start : match.end], match.first_word, match.edits) == (
        b"APACHE -- Licence",
        1,
        1,
    )


def test_rejects_notice_too_short_for_max_edit_distance(spark):
    with pytest.raises(ValueError, match="more characters than edits"):
        scan_licenses(make_df(spark, []), [Notice("x", "ab", 2)])
