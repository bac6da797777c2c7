"""Decompress crawled HTTP response payloads and decode them to text."""

import codecs
import re
import zlib

import pyarrow as pa

_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHARSET_PRESCAN_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets using a superset encoding, and pages rely on that behavior.
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_OR_ZLIB = zlib.MAX_WBITS | 32
_BARE_DEFLATE = -zlib.MAX_WBITS
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
# Cap expansion at deflate's maximum ratio. With the other codecs, a malicious payload of a few bytes can expand to
# gigabytes (a decompression bomb).
_MAX_EXPANSION, _READ_BYTES = 1032, 1 << 20


def decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding. A payload that the crawler already dechunked is returned unchanged."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(payload, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(payload[size_match.end() : offset])
    return b"".join(chunks) if chunks else payload


def decompress_payload(payload: bytes, headers: dict[str, str]) -> bytes | None:
    """Dechunk the payload and decompress the gzip, deflate, br and zstd content encodings.

    Return None for an unsupported encoding, corrupt data or a decompression bomb.
    """
    body = (
        decode_chunked(payload)
        if "chunked" in headers.get("transfer-encoding", "").lower()
        else payload
    )
    try:
        for encoding in reversed(
            headers.get("content-encoding", "").lower().replace(",", " ").split()
        ):
            if encoding != "identity":
                body = (
                    _decompress(body, _ARROW_CODECS[encoding])
                    if encoding in _ARROW_CODECS
                    else _inflate(body, encoding)
                )
    except (OSError, zlib.error):
        return None
    return body


def decode_text(body: bytes, content_type: str) -> str:
    """Decode using, in order of precedence, the BOM, the Content-Type charset, the HTML-declared charset or UTF-8."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return body.decode(charset, errors="replace")
    charset_match = _CHARSET.search(content_type.encode())
    if not charset_match and "html" in content_type:
        charset_match = _CHARSET.search(body, 0, _CHARSET_PRESCAN_BYTES)
    try:
        charset = (
            codecs.lookup(charset_match[1].decode()).name if charset_match else "utf-8"
        )
        return body.decode(_ENCODING_SUPERSETS.get(charset, charset), errors="replace")
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def _inflate(body: bytes, encoding: str) -> bytes:
    """Decompress all members of a stream that the crawler may have truncated.

    Also accepts raw deflate, because many servers omit the zlib header.
    """
    has_header = (
        body.startswith(_GZIP_MAGIC)
        or int.from_bytes(body[:2]) % 31 == 0
        and body[:1].hex().endswith("8")
    )
    members = []
    while not members or body.startswith(_GZIP_MAGIC):
        decompressor = zlib.decompressobj(
            _BARE_DEFLATE if encoding == "deflate" and not has_header else _GZIP_OR_ZLIB
        )
        members.append(decompressor.decompress(body))
        body = decompressor.unused_data
    return b"".join(members)


def _decompress(body: bytes, codec: str) -> bytes:
    content = bytearray()
    with pa.CompressedInputStream(pa.BufferReader(body), codec) as stream:
        while chunk := stream.read(_READ_BYTES):
            content += chunk
            if len(content) > _READ_BYTES + _MAX_EXPANSION * len(body):
                raise OSError("The payload is a decompression bomb")
    return bytes(content)
