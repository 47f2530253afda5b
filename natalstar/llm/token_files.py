"""Token ids in binary files, stored as compressed byte planes.

The container is Parquet, so that Spark's commit protocol keeps the files whole when
tasks fail, on any file system. One row is a segment: the ids of consecutive documents.

==============  ==========================================================================
``shard``       number of the writing partition; shards hold ascending ``doc_id`` ranges
``first``       ids in the shard before this segment
``doc_ids``     the segment's documents, in order
``lengths``     ids of each document, its end id included
``chunks``      chunk index: compressed bytes of every plane, ``PLANES`` per block
``data``        the planes, one after the other
==============  ==========================================================================

The ids of a segment, little-endian unsigned 32-bit integers, are cut into blocks of
``BLOCK_IDS``. Each block is transposed into ``PLANES`` byte planes (all lowest bytes, then
all second ones, and so on), and each plane is compressed with zstandard. To read block
``k`` alone, skip the first ``k * PLANES`` entries of ``chunks``.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 65_536
PLANES = 4
#: A segment is closed once it has this many ids; longer documents get one of their own.
SEGMENT_IDS = 1 << 20
#: Words whose ids a Python worker remembers, about 200 MB.
REMEMBERED_WORDS = 1_000_000

_SEGMENT = "shard int, first long, doc_ids array<long>, lengths array<long>, chunks array<int>, data binary"
_encoders: dict[str, WordEncoder] = {}

#: Words of these characters alone are composed already, and their capitals have one small form each.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+").fullmatch
#: The units that the tokenizer cuts such words into, once they are lower-cased.
_UNITS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+").findall


class WordEncoder:
    """Whole texts to ids, for a tokenizer that drops white space and lower-cases.

    Such a tokenizer treats the text between two spaces alike wherever it stands, so each
    distinct word passes through it once and its ids are remembered. Special tokens count in
    their own spelling alone, so texts that hold one in any spelling keep their capitals.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._ids: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [self._words(t.encode("utf-8", "replace")) for t in texts]
        if len(self._ids) > REMEMBERED_WORDS:
            self._ids.clear()
        missing = list(set().union(*words).difference(self._ids))
        self._learn(missing)
        return [b"".join(map(self._ids.__getitem__, w)) for w in words]

    def _words(self, text: bytes) -> list[bytes]:
        lower = text.lower()
        return (text if any(s in lower for s in self._special) else lower).split()

    def _learn(self, missing: list[bytes]) -> None:
        """Plain words are put together from units that are remembered too; other words take the whole way."""
        ids, mixed = self._ids, []
        for word in missing:
            text = word.decode()
            if word.isalpha():
                ids[word] = self._unit(text.lower())
            elif _PLAIN(text) and not any(s in word.lower() for s in self._special):
                ids[word] = b"".join([ids.get(u.encode()) or self._unit(u) for u in _UNITS(text.lower())])
            else:
                mixed.append(word)
        for i in range(0, len(mixed), 10_000):
            part = mixed[i : i + 10_000]
            found = self._tokenizer.encode_batch([w.decode() for w in part], add_special_tokens=False)
            ids.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(part, found))

    def _unit(self, unit: str) -> bytes:
        """The ids of a unit of the vocabulary's merges, which are in terms of bytes."""
        written = unit if unit.isascii() else self._bytes(unit)[0][0]
        found = self._ids[unit.encode()] = np.array([t.id for t in self._tokenizer.model.tokenize(written)], dtype="<u4").tobytes()
        return found


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker for the tokenizer file ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """The chunk index and the compressed planes of ``ids``."""
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = [compress(np.ascontiguousarray(plane))
              for at in range(0, len(ids), BLOCK_IDS)
              for plane in ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, PLANES).T]
    return [len(p) for p in planes], b"".join(planes)


def unpack(chunks: list[int], data: bytes) -> np.ndarray:
    """The ids that :func:`pack` has packed."""
    decompress = zstandard.ZstdDecompressor().decompress
    view, ends = memoryview(data), np.cumsum(chunks)
    planes = [np.frombuffer(decompress(view[e - n : e]), dtype=np.uint8) for n, e in zip(chunks, ends)]
    blocks = [np.stack(planes[i : i + PLANES], axis=1).reshape(-1) for i in range(0, len(planes), PLANES)]
    return np.concatenate(blocks).view("<u4") if blocks else np.empty(0, "<u4")


def write(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode all ``docs`` (``doc_id``, ``text``) and write their ids to the new folder ``path``.

    ``tokenizer`` is a file that every machine has. Documents are ordered by ``doc_id``, NULL
    first, equal ids by text. NULL and empty texts have the end id alone. Empty tables give a
    folder without segments.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_segments(tokenizer, end_id), _SEGMENT).write.option("compression", "none").parquet(path)


def _segments(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], dtype="<u4").tobytes()

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        parts: list[bytes] = []

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            chunks, data = pack(ids)
            row = {"shard": shard, "first": first, "doc_ids": doc_ids, "lengths": [len(p) // 4 for p in parts], "chunks": chunks, "data": data}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    parts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        first, size, doc_ids, parts = first + size, 0, [], []
        if doc_ids:
            yield segment()

    return of_partition


_ARROW = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("chunks", pa.list_(pa.int32())), ("data", pa.binary())])


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every segment under ``path`` with ``start``, the ids of all segments before it."""
    segments = spark.read.schema(_SEGMENT).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return segments.join(shards, "shard").withColumn("start", F.col("before") + F.col("first")).drop("before")


def digests(segments: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, from its stored ids."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, chunks, data = (batch.column(i)[row] for i in range(5))
                ids = unpack(chunks.as_py(), data.as_py())
                lengths = np.array(lengths.as_py(), dtype=np.int64)
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(ids[e - n : e]) for n, e in zip(lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.select("start", "doc_ids", "lengths", "chunks", "data").mapInArrow(
        of_batches, "doc_id long, start long, n_tokens long, ids_crc32 long")
