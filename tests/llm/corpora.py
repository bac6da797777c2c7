"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

_COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int64()},
    "pages": {"page_id": pa.int64(), "html": pa.string(), "url": pa.string()},
}
_SYLLABLES = ["ba", "Ke", "lo", "mü", "ni", "RO", "su", "té", "7", "語"]


def table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(_COLUMNS[name], row)) for row in rows], pa.schema(_COLUMNS[name])
    )


def make_df(
    spark: SparkSession, rows: Sequence[tuple], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(name, rows)).coalesce(2)


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in _COLUMNS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    """Read the first two columns of a table in ``data_dir`` as tuples, typically (ID, text)."""
    arrow_table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(_COLUMNS[name])[:2]
    )
    return list(zip(*arrow_table.to_pydict().values()))


def random_text(seed: object, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_documents() -> list[Document]:
    """Return documents with null, blank, periodic and very long texts, and null, duplicate and extreme IDs."""
    multiline_text = "\n".join(random_text(seed, 12) for seed in range(6))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (903, "a" * 300),
        (904, "ab " * 100 + "a" * 70),
        (905, random_text("long", 40_000)),
        (906, multiline_text),
        (906, multiline_text),
        (906, f"\0 É 😀 x {multiline_text}"),
        (None, multiline_text),
        (None, None),
        (2**63 - 1, multiline_text),
        (-(2**63), random_text(0, 12)),
    ]


def normalized_words(text: str | None) -> list[str]:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
