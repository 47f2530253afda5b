"""WARC files as other programs write them. All records are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os

from natalstar.llm.warc_segments import payload_digest, read, records

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def record(kind: str, name: str, block: bytes, version: str = "1.0", length: int | None = None, **fields: str) -> bytes:
    lines = [f"WARC/{version}", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items())]
    return "\r\n".join([*lines, f"content-length: {len(block) if length is None else length}", "", ""]).encode() + block + b"\r\n\r\n"


INNER = record("response", "inner", HTTP + b"an archive inside a page") + record("metadata", "inner-2", b"", "1.1")
RECORDS = [
    record("warcinfo", "info", b"software: some crawler\r\n"),
    record("request", "ask", b"GET / HTTP/1.1\r\n\r\n"),
    record("response", "plain", HTTP + b"plain", WARC_Target_URI="http://a.example/"),
    record("response", "empty", b"", "1.1"),
    record("response", "nested", HTTP + INNER + b"tail", "1.1"),
    record("response", "short", HTTP + b"cut", length=100),
    record("response", "after", HTTP + b"after", WARC_Payload_Digest=f"sha1:{payload_digest(b'after')}"),
    record("response", "hex", HTTP + b"hex", WARC_Payload_Digest=f"sha256:{hashlib.sha256(b'hex').hexdigest()}"),
    record("response", "wrong", HTTP + b"wrong", WARC_Payload_Digest=f"sha1:{payload_digest(b'other')}"),
    record("response", "names", b"192.0.2.1 a.example", Content_Type="text/dns"),
    record("revisit", "again", HTTP, WARC_Refers_To="<urn:uuid:plain>"),
    record("metadata", "notes", b"a: b"),
]
PAYLOADS = {
    "plain": (b"plain", True), "empty": (b"", True), "nested": (INNER + b"tail", True), "short": (b"cut", False), "after": (b"after", True),
    "hex": (b"hex", True), "wrong": (b"wrong", False), "names": (b"192.0.2.1 a.example", True), "again": (None, True)}


def test_no_record_of_other_writers_is_lost(spark, scratch):
    folder = os.path.join(scratch, "foreign")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.warc"), "wb") as plain:
        plain.write(b"".join(RECORDS))
    with open(os.path.join(folder, "b.warc.gz"), "wb") as packed:  # each record compressed by itself
        packed.write(b"".join(map(gzip.compress, RECORDS)))
    with open(os.path.join(folder, "c.warc"), "wb"):
        pass
    assert records(spark, folder).count() == 2 * len(RECORDS)
    rows = read(spark, folder).collect()
    found = sorted((r.record_id[10:-1], None if r.payload is None else bytes(r.payload), r.whole) for r in rows)
    assert found == sorted(2 * [(name, *rest) for name, rest in PAYLOADS.items()])
    assert {(r.page_id, r.refers_to) for r in rows} == {(None, None)}
    assert {r.refers_to_id for r in rows if r.record_type == "revisit"} == {"<urn:uuid:plain>"}
    assert {r.uri for r in rows if "plain" in r.record_id} == {"http://a.example/"}
