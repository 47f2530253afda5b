"""Writing pages to WARC files and reading them back, segmented records included.

Payloads go out in chunked transfer framing. A record longer than a segment continues in
``continuation`` records that name the first one's id; the last of them has the total
length. Reading groups these by that id, orders them by segment number, checks that none is
missing and that the total is right, and then takes off the framing.

Spark's text writer and reader handle the files, on any file system: records end with a
blank line, and the next one begins with the version line, which together separate the rows.
Files of other writers may hold the same bytes inside a block. There the stated length decides
which rows make up a record. The writer breaks chunks inside the version text, so that this
never happens in its own files.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
END = "\r\n\r\n"
#: What separates two records, of either version of the format.
BETWEEN = END + "WARC/1."
#: The longest block that fits a row.
LONGEST = 2**31 - 1
#: Records are handed on once their blocks add up to this.
BATCH_BYTES = 2**24
CHUNK_BYTES = 8192
_PAGE_ID = r"^<urn:page:(-?\d+)>$"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of ``payload`` in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing, with no chunk holding the version text."""
    cuts = {*range(0, len(payload), CHUNK_BYTES), len(payload), *(m.start() + 2 for m in re.finditer(rb"WARC/1\.", payload))}
    cuts = sorted(cuts)
    return b"".join(b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(cuts, cuts[1:])) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload framed in ``body``; None if the framing is broken."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
        if size < 0 or len(parts[-1]) < size or body[at - 2 : at] != b"\r\n":
            return None
    return None


def _record(kind: str, name: str, block: bytes, **fields: object) -> bytes:
    lines = [VERSION.decode(), f"WARC-Type: {kind}", f"WARC-Record-ID: {name}"]
    lines += [f"{k.replace('_', '-')}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "replace") + block


def _records(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit of page ``first``, or a response in one or more segments."""
    name = f"<urn:page:{'' if page_id is None else page_id}>"
    fields = {"WARC_Date": date, "WARC_Target_URI": re.sub(r"[\x00-\x20\x7f]", "%20", url) if url else None,
              "WARC_Payload_Digest": f"sha1:{payload_digest(payload)}", "Content_Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        yield _record("revisit", name, head + b"Content-Length: %d\r\n\r\n" % len(payload), **fields, WARC_Refers_To=f"<urn:page:{first}>",
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record("response", name, block, **fields)
        return
    starts = range(0, len(block), segment_bytes)
    for number, at in enumerate(starts, 1):
        part = block[at : at + segment_bytes]
        if number == 1:
            yield _record("response", name, part, **fields, WARC_Segment_Number=1)
        else:
            yield _record("continuation", f"<urn:page:{page_id}:segment:{number}>", part, WARC_Date=date, WARC_Segment_Origin_ID=name,
                          WARC_Segment_Number=number, WARC_Segment_Total_Length=len(block) if number == len(starts) else None)


def write(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0, segment_bytes: int = 32_768,
          compression: str = "gzip") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files to the new folder ``path``.

    The payload is the page's html in UTF-8, empty for NULL. Of equal payloads of at least
    ``min_revisit_bytes``, that of the smallest ``page_id`` is stored and the others revisit it.
    Files are compressed whole; with ``compression="none"`` Spark can split them. A
    record id must be unique, so of rows with the same ``page_id`` (or NULL) one is written.
    """
    # With the digest at hand before rows are dealt out, only one shuffle carries the html.
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.octet_length(html).alias("bytes"),
                         F.sha2(html, 256).alias("key")).dropDuplicates(["page_id"])
    keys = pages.where(F.col("bytes") >= min_revisit_bytes).select("page_id", "key")
    firsts = keys.groupBy("key").agg(F.min("page_id").alias("first"))
    again = keys.join(firsts, "key").where("page_id <> first").select("page_id", "first", F.col("key").alias("same"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                rows = batch.iloc[i : i + 200].astype({"page_id": object, "first": object})
                yield pd.DataFrame({"record": [r for page_id, url, html, first in rows.itertuples(index=False) for r in _records(
                    None if pd.isna(page_id) else int(page_id), url, html.encode("utf-8", "replace"), None if pd.isna(first) else int(first), date, segment_bytes)]})

    written = pages.join(again, "page_id", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html", F.when(F.col("key") == F.col("same"), F.col("first")).cast("string").alias("first"))
    written.mapInPandas(records, "record binary").select(F.col("record").cast("string").alias("value")).write.option(
        "lineSep", END).option("compression", compression).text(path)


_PARSED = "record_id string, kind string, origin string, number int, total long, refers_to string, digest string, uri string, block binary, whole boolean"


def _number(fields: dict[str, str], name: str, default: int) -> int:
    text = fields.get(name, "")
    return int(text) if text.isascii() and text.isdigit() else default


def _framed(pieces: Iterator[tuple[bytes, str]]) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Header fields, block and completeness of each record, from (text between separators, its place).

    A block that holds separators goes on in the next pieces of the same place. If those don't add
    up to the stated length, the record was cut short, and they are records of their own.
    """
    piece = next(pieces, None)
    while piece is not None:
        head, _, block = piece[0].partition(b"\r\n\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")) if v}
        length, size, place, more = _number(fields, "content-length", 0), len(block), piece[1], []
        piece = next(pieces, None)
        while size < length <= LONGEST and piece is not None and piece[1] == place:
            more.append(piece)
            size += len(BETWEEN) + len(piece[0])
            piece = next(pieces, None)
        if more and size not in (length, length + len(END)):  # the last record of a file keeps its blank line
            pieces = chain(more[1:], [] if piece is None else [piece], pieces)
            piece, more, size = more[0], [], len(block)
        yield fields, BETWEEN.encode().join([block, *(text for text, _ in more)])[:length], size >= length


def records(spark: SparkSession, path: str) -> DataFrame:
    """Every record in the WARC files under ``path``, as it stands there; versions 1.0 and 1.1.

    ``whole`` is false if a block is shorter than its header says. So is a block that holds the
    start of another record just where Spark splits the file, which it does to uncompressed files only.
    """

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for fields, block, whole in _framed(piece for batch in batches for piece in zip(batch["value"], batch["place"])):
            name = fields.get("warc-record-id")
            rows.append((name, fields.get("warc-type", "").lower(), fields.get("warc-segment-origin-id", name), _number(fields, "warc-segment-number", 0),
                         _number(fields, "warc-segment-total-length", -1), fields.get("warc-refers-to"), fields.get("warc-payload-digest"),
                         fields.get("warc-target-uri"), block, whole))
            size += len(block)
            if size > BATCH_BYTES or len(rows) >= 1000:
                yield pd.DataFrame(rows, columns=names)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=names)

    names = [c.split()[0] for c in _PARSED.split(", ")]
    lines = spark.read.option("lineSep", BETWEEN).text(path).where("value <> ''")
    place = F.concat_ws(":", "_metadata.file_block_start", "_metadata.file_path")
    return lines.select(F.col("value").cast("binary").alias("value"), place.alias("place")).mapInPandas(parsed, _PARSED)


_JOINED = "record_id string, kind string, refers_to string, digest string, uri string, block binary, whole boolean"


def _join_segments(parts: pd.DataFrame) -> pd.DataFrame:
    """One record from its segments, whole if all are there and add up to the total length."""
    parts = parts.sort_values("number").drop_duplicates("number")
    block = b"".join(parts["block"])
    whole = bool(parts["whole"].all()) and list(parts["number"]) == list(range(1, len(parts) + 1)) and parts["total"].iat[-1] == len(block)
    first = parts.iloc[0]
    return pd.DataFrame({"record_id": [first["origin"]], "kind": [first["kind"]], "refers_to": [first["refers_to"]],
                         "digest": [first["digest"]], "uri": [first["uri"]], "block": [block], "whole": [whole]})


def _digest_holds(stated: str, *payloads: bytes) -> bool:
    """True if ``stated``, such as ``sha1:`` and a value in base32 or hex, belongs to one of ``payloads``, or can't be checked."""
    label, _, value = stated.rpartition(":")
    label = label.lower().replace("-", "") or "sha1"
    if label not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digests = [hashlib.new(label, p).digest() for p in payloads]
    return any(value.upper().rstrip("=") in (base64.b32encode(d).decode().rstrip("="), d.hex().upper()) for d in digests)


def _payload(block: bytes) -> tuple[bytes | None, bytes]:
    """The payload of a response's block, None if its framing is broken, and the bytes that it was framed in."""
    if not block.startswith(b"HTTP/"):
        return block, block
    head, _, body = block.partition(b"\r\n\r\n")
    return (unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding:\s*chunked", head) else body), body


def read(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the WARC files under ``path``, of this or other writers: one row per response or revisit.

    ``page_id``, ``record_type``, ``refers_to`` (the page revisited), ``payload`` (NULL for
    revisits and broken framing), ``payload_bytes`` and ``payload_digest`` (of the full payload,
    also for revisits), ``whole`` (all segments found, lengths right, and the digest if there is
    one), ``record_id``, ``refers_to_id`` and ``uri`` as they stand in the file. Page ids
    are NULL in files of other writers. Segments whose first one is missing come out as a row of
    type ``continuation``. Records of other types, such as ``warcinfo``, are left out.
    """
    found = records(spark, path).where("kind IN ('response', 'revisit', 'continuation') OR number > 0")
    joined = found.where("number > 0").groupBy("origin").applyInPandas(_join_segments, _JOINED)
    whole = found.where("number = 0").select(*(c.split()[0] for c in _JOINED.split(", ")))

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                if r.kind == "revisit":
                    stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", r.block.partition(b"\r\n\r\n")[0])
                    digest = r.digest.rpartition(":")[2] if r.digest else None
                    rows.append((r.record_id, r.kind, r.refers_to, r.uri, None, int(stated[1]) if stated else None, digest, r.whole))
                    continue
                payload, framed = _payload(r.block)
                real = payload_digest(payload or b"")
                holds = not r.digest or r.digest == f"sha1:{real}" or _digest_holds(r.digest, payload or b"", framed)
                rows.append((r.record_id, r.kind, r.refers_to, r.uri, payload, len(payload or b""), real, r.whole and payload is not None and holds))
            yield pd.DataFrame(rows, columns=["record_id", "record_type", "refers_to_id", "uri", "payload", "payload_bytes", "payload_digest", "whole"]).astype({"payload_bytes": "Int64"})

    pages = whole.unionByName(joined).where("kind IN ('response', 'revisit', 'continuation')").mapInPandas(
        decoded, "record_id string, record_type string, refers_to_id string, uri string, payload binary, payload_bytes long, payload_digest string, whole boolean")

    def page(name: str):
        return F.expr(f"try_cast(regexp_extract({name}, '{_PAGE_ID.replace(chr(92), chr(92) * 2)}', 1) AS long)")

    return pages.withColumn("page_id", page("record_id")).withColumn("refers_to", page("refers_to_id"))
