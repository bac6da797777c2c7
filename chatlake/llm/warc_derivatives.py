"""Derive metadata records and plain-text conversion records from WARC response records."""

import base64
import hashlib
import json
import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.frames import annotate_rows, to_utf8_bytes
from chatlake.llm.markup import (
    BLOCK_TAGS,
    parse_attributes,
    clean_text,
    extract_title,
    tokenize_html,
)
from chatlake.llm.payloads import decode_text, decode_chunked, decompress_payload
from chatlake.llm.warc import (
    Headers,
    Record,
    build_record,
    headers_to_dict,
    digest,
    parse_headers,
    parse_record,
    record_id,
)

MALFORMED = "malformed"
DERIVED_COLUMNS = {
    "warc_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "target_uri": "string",
    "source_payload_digest": "string",
    "source_intact": "boolean",
    "block_digest": "string",
    "record": "binary",
}

# Maps each HTML tag that links to another resource to its URL attribute.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "img": "src",
    "link": "href",
    "source": "src",
}
_HTTP_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
_HEADER_END = re.compile(rb"\r?\n\r?\n")


class _Response(NamedTuple):
    status: int | None
    headers: Headers
    payload: bytes


def derive_records(records: DataFrame) -> DataFrame:
    """Replace each response ``record`` with a ``metadata`` record and, for HTML or text, a ``conversion`` record.

    Both reference the response in ``WARC-Refers-To`` and keep its URI and date; the metadata also references the
    conversion. The metadata is JSON containing the response's WARC and HTTP headers, digests, title, meta tags and
    links. The conversion contains the visible text, one line per block element. ``DERIVED_COLUMNS`` are added and
    all other columns are preserved, without a shuffle.

    ``source_intact`` is false if a declared digest does not match. Non-response records are dropped. A null or
    unparseable record produces a ``malformed`` row with a null ``record``. IDs are derived from the source, so
    duplicate responses produce duplicate records.
    """
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in DERIVED_COLUMNS.items()
    )
    sources = records.drop(*DERIVED_COLUMNS.keys() - {"record"})
    derived = annotate_rows(
        sources,
        lambda raw: (_derive_rows(raw),),
        f"record array<struct<{fields}>>",
        to_utf8_bytes("record"),
    )
    exploded = derived.withColumn("record", F.explode("record"))
    return exploded.withColumns(
        {name: F.col("record")[name] for name in DERIVED_COLUMNS}
    )


def _derive_rows(raw: bytes) -> list[tuple]:
    source = parse_record(raw)
    if source is None:
        return [(MALFORMED, None, None, None, None, False, None, None)]
    warc_headers = headers_to_dict(source.headers)
    if warc_headers.get("warc-type") != "response":
        return []

    response = _parse_response(source)
    payload_digest = warc_headers.get("warc-payload-digest") or digest(response.payload)
    block_digest = warc_headers.get("warc-block-digest") or digest(source.block)
    digests_match = _digest_matches(block_digest, source.block) and (
        _digest_matches(payload_digest, response.payload)
        or _digest_matches(payload_digest, decode_chunked(response.payload))
    )
    text, page_metadata = _extract_content(response)
    envelope = {
        "warc_headers": source.headers,
        "block_digest": block_digest,
        "payload_digest": payload_digest,
        "payload_length": len(response.payload),
        "digests_match": digests_match,
        "http_status": response.status,
        "http_headers": response.headers,
        "html": page_metadata,
    }
    blocks = {"metadata": ("application/json", json.dumps(envelope).encode())}
    if text is not None:
        blocks["conversion"] = (
            "text/plain; charset=utf-8",
            text.encode(errors="replace"),
        )

    source_id, uri, date = (
        warc_headers.get(name)
        for name in ("warc-record-id", "warc-target-uri", "warc-date")
    )
    ids = {
        warc_type: record_id(f"{warc_type} {source_id} {uri} {block_digest}")
        for warc_type in blocks
    }
    rows = []
    for warc_type, (content_type, block) in blocks.items():
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": ids[warc_type],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": (
                ids.get("conversion") if warc_type == "metadata" else None
            ),
            "WARC-Block-Digest": (derived_digest := digest(block)),
            "Content-Type": content_type,
        }
        record = build_record(headers.items(), block)
        rows.append(
            (
                warc_type,
                ids[warc_type],
                source_id,
                uri,
                payload_digest,
                digests_match,
                derived_digest,
                record,
            )
        )
    return rows


def _parse_response(source: Record) -> _Response:
    """Parse the block as an HTTP response. Treat a non-HTTP block as a raw payload with the record's content type."""
    status_match = _HTTP_STATUS_LINE.match(source.block)
    if not status_match:
        return _Response(
            None,
            [("Content-Type", headers_to_dict(source.headers).get("content-type", ""))],
            source.block,
        )
    head, *payload = _HEADER_END.split(source.block, maxsplit=1)
    return _Response(
        int(status_match[1]), parse_headers(head.decode("latin-1")), b"".join(payload)
    )


def _extract_content(response: _Response) -> tuple[str | None, dict | None]:
    """Extract the text and, for HTML, page metadata. Both are None for non-text payloads or if decompression fails."""
    headers = headers_to_dict(response.headers)
    content_type = headers.get("content-type", "").lower()
    is_html = "html" in content_type
    body = (
        decompress_payload(response.payload, headers)
        if is_html or content_type.startswith("text/")
        else None
    )
    if body is None:
        return None, None
    text = decode_text(body, content_type)
    return _parse_page(text) if is_html else (text, None)


def _parse_page(html: str) -> tuple[str, dict]:
    lines, links, meta_tags = [[]], [], []
    for tag, attributes, text in tokenize_html(html):
        if tag in _LINK_ATTRIBUTES:
            if url := parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]):
                links.append({"tag": tag, "url": url})
        elif tag == "meta":
            meta_tags.append(parse_attributes(attributes))
        elif tag and (tag == "br" or tag.removeprefix("/") in BLOCK_TAGS):
            lines.append([])
        lines[-1].append(text)
    visible_text = "\n".join(
        filter(None, (clean_text("".join(line)) for line in lines))
    )
    return visible_text, {
        "title": extract_title(html),
        "metas": meta_tags,
        "links": links,
    }


def _digest_matches(declared_digest: str, data: bytes) -> bool:
    """Check a base32 or hex digest against ``data``. Unsupported algorithms cannot be verified, so they pass."""
    algorithm, _, expected = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")
