"""Round-trip tests for content encodings and hand-written cases for charset decoding. All payloads are synthetic."""

import gzip
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chatlake.llm.payloads import decode_text, decompress_payload
from tests.llm.corpora import random_text

BODY = random_text(0, 3000).encode()
ENCODED_PAYLOADS = {
    "plain": ("", BODY),
    "identity": ("identity", BODY),
    "gzip": ("GZIP", gzip.compress(BODY)),
    "members": (
        "x-gzip",
        gzip.compress(BODY[:100]) + gzip.compress(BODY[100:]) + b"\r\n",
    ),
    "zlib": ("deflate", zlib.compress(BODY)),
    "bare": ("deflate", zlib.compress(BODY, wbits=-zlib.MAX_WBITS)),
    "brotli": ("br", pa.compress(BODY, "brotli", asbytes=True)),
    "twice": ("gzip, zstd", pa.compress(gzip.compress(BODY), "zstd", asbytes=True)),
}


@pytest.mark.parametrize("name", ENCODED_PAYLOADS)
def test_content_encodings_round_trip(name):
    encoding, payload = ENCODED_PAYLOADS[name]
    assert decompress_payload(payload, {"content-encoding": encoding}) == BODY


def test_truncated_gzip_stream_decompresses_to_prefix():
    prefix = decompress_payload(
        gzip.compress(BODY)[:2000], {"content-encoding": "gzip"}
    )
    assert len(prefix) > 2000 and BODY.startswith(prefix)


@pytest.mark.parametrize(("coding", "codec"), [("br", "brotli"), ("zstd", "zstd")])
def test_rejects_decompression_bomb(coding, codec):
    assert (
        decompress_payload(
            pa.compress(bytes(50 << 20), codec, asbytes=True),
            {"content-encoding": coding},
        )
        is None
    )


@given(st.binary(), st.sampled_from(["gzip", "deflate", "br", "zstd", "unheard-of"]))
def test_arbitrary_payload_does_not_raise(payload, encoding):
    assert isinstance(
        decompress_payload(
            payload, {"content-encoding": encoding, "transfer-encoding": "chunked"}
        ),
        bytes | None,
    )


@pytest.mark.parametrize(
    ("body", "content_type", "text"),
    [
        ("é語".encode("utf-16"), "text/plain", "é語"),
        ("é".encode("utf-8-sig"), "text/html; charset=iso-8859-1", "é"),
        (b"\x93a\x94", "text/html; charset=latin1", "“a”"),
        (b"charset=cp1252 \xc3\xa9", "text/plain", "charset=cp1252 é"),
        (b"abc", "text/plain; charset=base64", "abc"),
    ],
)
def test_charset_decoding_matches_browser_behavior(body, content_type, text):
    assert decode_text(body, content_type) == text
