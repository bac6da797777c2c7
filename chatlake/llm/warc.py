"""Read and write web archive records (WARC, ISO 28500). DataFrames store each record in the binary ``record`` column."""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.frames import BATCH_BYTES, annotate_rows
from chatlake.storage.filesystem import Folder

Headers = list[tuple[str, str]]

_MAGIC, _BLANK_LINE = b"WARC/1.", b"\r\n\r\n"
_RECORD_BOUNDARY = b"\n" + _MAGIC
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_RECORD_END = re.compile(rb"\r\n\r\n[\r\n]*+(?:WARC/1\.|\Z)")
# Spark's size limit for a single value. Larger records cannot be stored, so they are not worth buffering.
_MAX_VALUE_BYTES = 2**31 - 1
# Maps each compression codec to its file extension and the trailing bytes of every stored record.
_FILE_FORMATS = {"gzip": (".warc.gz", b"\0"), "none": (".warc", _BLANK_LINE)}
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


class Record(NamedTuple):
    """A parsed WARC record: its ordered headers and content block."""

    headers: Headers
    block: bytes


def parse_record(raw: bytes) -> Record | None:
    """Parse a record. Return None if it has no version line or does not end at its declared length."""
    if _declared_size(raw) != len(raw) or not raw.endswith(_BLANK_LINE):
        return None
    head, _, rest = raw.partition(_BLANK_LINE)
    return Record(
        parse_headers(head.decode(errors="replace")), rest[: -len(_BLANK_LINE)]
    )


def build_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, adding ``Content-Length``, omitting null headers and escaping line breaks in values."""
    fields = [
        f"{name}: {value}"
        for name, value in [*headers, ("Content-Length", len(block))]
        if value is not None
    ]
    head = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in ["WARC/1.1", *fields]
    )
    return head.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_headers(head: str) -> Headers:
    """Parse the header fields after the first line, unfolding continuation lines."""
    fields = [
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(" ", head).split("\n")[1:]
    ]
    return [(name.strip(), value.strip()) for name, colon, value in fields if colon]


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def digest(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest conventionally used in web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(name: str) -> str:
    """Return a deterministic ID for ``name``, so that reruns and task retries write identical records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null ``record`` values to a new folder, as one ``.warc.gz`` or ``.warc`` file per task.

    With ``gzip``, each record is a separate gzip member, as the standard recommends, so readers can seek to any record.
    """
    if compression not in _FILE_FORMATS:
        raise ValueError(f"compression must be one of {list(_FILE_FORMATS)}")
    extension, terminator = _FILE_FORMATS[compression]
    non_null = records.select("record").dropna()
    if compression == "gzip":
        non_null = annotate_rows(
            non_null, lambda raw: (_gzip_member(raw),), "record binary", F.col("record")
        )
    # The text writer's commit protocol makes retries safe. It appends a separator, so strip the terminator first.
    lines = non_null.select(
        F.substring("record", 1, F.length("record") - len(terminator)).cast("string")
    )
    lines.write.text(path, compression="none", lineSep=terminator.decode())
    folder = Folder(records.sparkSession, path)
    for name in folder.matches("part-*.txt"):
        folder.rename(name, name.removesuffix(".txt") + extension)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per ``record``, without loading whole files into memory.

    Corrupt byte ranges are also returned as rows, which ``parse_record`` rejects, and reading resumes at the next
    version line. In a plain file, a record is also treated as corrupt if it both spans two input splits and contains
    an embedded version line. Gzipped files are never split.
    """
    chunks = spark.read.text(path, lineSep=_RECORD_BOUNDARY.decode()).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary"),
    )
    return chunks.mapInArrow(_assemble_records, "record binary")


def _gzip_member(raw: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    The last byte is the high byte of the uncompressed size. It is nonzero from 16 MiB, so an empty member is appended.
    """
    member = gzip.compress(raw, compresslevel=6, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def _declared_size(raw: bytes) -> int:
    """Return the total record size implied by ``Content-Length``, or 0 if it is missing or ``raw`` is not a record."""
    block_start = raw.find(_BLANK_LINE) + len(_BLANK_LINE)
    length_match = raw.startswith(_MAGIC) and _CONTENT_LENGTH.search(
        raw, 0, block_start
    )
    return block_start + int(length_match[1]) + len(_BLANK_LINE) if length_match else 0


def _assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*[column.to_pylist() for column in batch.columns])
    )
    records, buffered_bytes = [], 0
    for _, split_rows in groupby(rows, key=lambda row: row[0]):
        for record in _split_records(
            _restore_boundaries(chunk for _, chunk in split_rows)
        ):
            records.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch({"record": pa.array(records, pa.binary())})
                records, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _restore_boundaries(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Restore the delimiters that the text reader stripped from the chunks of one input split."""
    restored = _MAGIC + next(chunks).removeprefix(_MAGIC)
    for chunk in chunks:
        yield restored + b"\n"
        restored = _MAGIC + chunk
    yield restored + b"\n" if restored.endswith(b"\r") else restored


def _split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Split at each record's declared length, falling back to the next version line if no record ends there."""
    for chunk in chunks:
        buffer = bytearray(chunk)
        while buffer:
            size = _declared_size(buffer)
            while len(buffer) < size <= _MAX_VALUE_BYTES and (
                next_chunk := next(chunks, None)
            ):
                buffer += next_chunk
            if not _starts_with_record(buffer, size):
                next_version_line = _VERSION_LINE.search(buffer, 1)
                size = next_version_line.start() if next_version_line else len(buffer)
            yield bytes(buffer[:size])
            del buffer[:size]


def _starts_with_record(buffer: bytearray, size: int) -> bool:
    """Check whether the buffer starts with a complete record of ``size`` bytes.

    A truncated header merges with the next record's header, so it is detected by a duplicate ``WARC-Type`` field.
    """
    if not 0 < size <= len(buffer) or not _RECORD_END.match(
        buffer, size - len(_BLANK_LINE)
    ):
        return False
    return buffer.count(b"\r\nWARC-Type:", 0, buffer.find(_BLANK_LINE)) <= 1
