"""Test byte-exact WARC round trips and check derived records against known values. All responses are synthetic."""

import gzip
import hashlib
import json
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from chatlake.llm.warc import (
    build_record,
    headers_to_dict,
    digest,
    parse_record,
    read_warc,
    write_warc,
)
from chatlake.llm.warc_derivatives import derive_records
from chatlake.session import session_settings

PAGE = b"""<html><head><title>A &amp; B</title><meta name="robots" content="all"><script>x="<p>"</script></head>
<body><h1>Caf\xc3\xa9</h1><p>one <a href="/next?a=1&amp;b=2">two</a><br>three<img src=i.png></body></html>"""


def make_response(name, payload, http_headers="Content-Type: text/html", **overrides):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": digest(payload),
    }
    return build_record((warc_headers | overrides).items(), block)


def make_records_df(spark, records):
    return spark.createDataFrame(
        pa.table({"record": pa.array(records, pa.binary())})
    ).coalesce(1)


def test_record_format_follows_warc_spec():
    raw_record = build_record(
        [
            ("WARC-Type", "resource"),
            ("WARC-Target-URI", "a\r\nb: c"),
            ("WARC-Date", None),
        ],
        b"abc",
    )
    expected_header = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: a%0D%0Ab: c\r\nContent-Length: 3"
    assert raw_record == expected_header + b"\r\n\r\nabc\r\n\r\n"
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    source = make_response(
        "a", PAGE, "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b;\r\n c"
    )
    rows = derive_records(make_records_df(spark, [source])).collect()
    metadata, conversion = derived_records = [parse_record(row.record) for row in rows]
    for row, record in zip(rows, derived_records):
        headers = headers_to_dict(record.headers)
        assert headers["warc-refers-to"] == row.refers_to == "<urn:test:a>"
        assert headers["warc-block-digest"] == row.block_digest == digest(record.block)
        assert (headers["warc-type"], headers["warc-record-id"]) == (
            row.warc_type,
            row.record_id,
        )
        assert (headers["warc-date"], headers["warc-target-uri"]) == (
            "2024-01-02T03:04:05Z",
            "https://example.org/a",
        )
        assert (row.source_payload_digest, row.source_intact) == (digest(PAGE), True)
    assert (
        headers_to_dict(metadata.headers)["warc-concurrent-to"]
        == rows[1].record_id
        != rows[0].record_id
    )
    assert conversion.block.decode() == "Café\none two\nthree"

    envelope = json.loads(metadata.block)
    assert list(map(tuple, envelope["warc_headers"])) == parse_record(source).headers
    assert envelope["http_headers"] == [
        ["Content-Type", "text/html"],
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b; c"],
    ]
    assert envelope["html"] == {
        "title": "A & B",
        "metas": [{"name": "robots", "content": "all"}],
        "links": [{"tag": "a", "url": "/next?a=1&b=2"}, {"tag": "img", "url": "i.png"}],
    }


def test_payloads_are_decompressed_and_decoded(spark):
    compressed = gzip.compress(b"<p>zipped")
    plain_text_header = "Content-Type: text/plain"
    chunked = (
        b"5\r\n"
        + compressed[:5]
        + b"\r\n%x;x=y\r\n" % (len(compressed) - 5)
        + compressed[5:]
        + b"\r\n0\r\n\r\n"
    )
    chunked_gzip_headers = "content-type: text/html\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked"
    expected_by_response = {
        make_response(1, chunked, chunked_gzip_headers): "zipped",
        make_response(
            2, b"<b>caf\xe9", f"{plain_text_header}; charset=ISO-8859-1"
        ): "<b>café",
        make_response(3, b'<meta charset="cp1252">\x80'): "€",
        make_response(4, b"\xff", f"{plain_text_header}; charset=unheard-of"): "�",
        make_response(5, b""): "",
        make_response(6, b"<p>long" * 200_000): "\n".join(["long"] * 200_000),
        make_response(7, b"\x89PNG", "Content-Type: image/png"): None,
        make_response(
            8, b"not gzip", f"{plain_text_header}\r\nContent-Encoding: gzip"
        ): None,
    }
    rows = derive_records(make_records_df(spark, list(expected_by_response))).collect()
    texts = {
        row.refers_to: parse_record(row.record).block.decode()
        for row in rows
        if row.warc_type == "conversion"
    }
    assert [
        texts.get(row.refers_to) for row in rows if row.warc_type == "metadata"
    ] == list(expected_by_response.values())


def test_handles_edge_case_records(spark):
    hex_digest_record = make_response(
        "hex",
        PAGE,
        **{"WARC-Payload-Digest": f"SHA-256:{hashlib.sha256(PAGE).hexdigest()}"},
    )
    tampered = make_response("bad", PAGE).replace(b"three", b"THREE")
    request = make_response("r", b"", **{"WARC-Type": "request"})
    rows = derive_records(
        make_records_df(
            spark,
            [
                None,
                b"",
                hex_digest_record[:-9],
                request,
                hex_digest_record,
                hex_digest_record,
                tampered,
            ],
        )
    ).collect()
    assert Counter((row.warc_type, row.source_intact) for row in rows) == {
        ("malformed", False): 3,
        ("metadata", True): 2,
        ("conversion", True): 2,
        ("metadata", False): 1,
        ("conversion", False): 1,
    }


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_round_trip_preserves_bytes(spark, tmp_path, compression):
    nested = make_response("outer", b"\n" + make_response("inner", PAGE) * 2)
    records = [
        make_response("a", bytes(range(256))),
        nested,
        make_response("b", b""),
        make_response("c", b"\r\n\r"),
    ]
    write_warc(
        make_records_df(spark, [*records, None]), str(tmp_path / "archive"), compression
    )
    (part_file,) = (tmp_path / "archive").glob("part-*")
    assert (
        gzip.decompress(part_file.read_bytes())
        if compression == "gzip"
        else part_file.read_bytes()
    ) == b"".join(records)
    assert [
        row.record for row in read_warc(spark, str(tmp_path / "archive")).collect()
    ] == records


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [
        make_response("a", PAGE),
        make_response("large", bytes(17 << 20)),
        make_response("b", PAGE),
    ]
    write_warc(make_records_df(spark, records), str(tmp_path / "archive"))
    (part_file,) = (tmp_path / "archive").glob("part-*.warc.gz")
    members, remaining = [], part_file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == records


def test_reads_file_with_one_gzip_member_per_record(spark, tmp_path):
    records = [make_response(i, PAGE) for i in range(3)]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == records


def test_corrupt_records_do_not_affect_valid_records(spark, tmp_path):
    # Deliberately corrupt records by truncating the block or header, or setting an incorrect Content-Length.
    long_record = make_response("long", PAGE * 50)
    valid_records = [make_response(i, PAGE) for i in range(40)]
    wrong_length_records = [
        long_record.replace(b"Content-Length: ", b"Content-Length: " + prefix)
        for prefix in (b"1", b"9" * 12)
    ]
    corrupt_records = [
        long_record[:900],
        long_record[:900] + b"\n",
        long_record[:60],
        long_record[:-6],
        *wrong_length_records,
        b"\r\n",
    ]
    records = [
        record
        for i, corrupt_record in enumerate(corrupt_records)
        for record in (valid_records[i], corrupt_record)
    ] + valid_records
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    actual = [row.record for row in read_warc(spark, str(tmp_path)).collect()]
    assert actual == records
    assert [
        raw_record for raw_record in actual if parse_record(raw_record) is None
    ] == corrupt_records


def test_uncompressed_file_is_split_across_partitions(spark, tmp_path):
    records = [make_response(i, PAGE * i) for i in range(30)]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "7001"}):
        records_df = read_warc(spark, str(tmp_path))
        assert records_df.rdd.getNumPartitions() > 10
        assert sorted(row.record for row in records_df.collect()) == sorted(records)
