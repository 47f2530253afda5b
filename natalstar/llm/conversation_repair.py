"""Repair of the turn structure of conversations with as few edits as possible.

A conversation is sound if it is empty, or has pairs of a user's and an assistant's turn, in
that order, after at most one system turn. Turns may be kept, deleted, given to another
speaker, or inserted. Blank turns and turns said before are always deleted.

Each way through the edits is one integer. Its high digits are the cost, and its low digits
spell the audit, one letter per edit: every turn has a field of two letters, an insertion
before it and what happens to it, with zeros at the end where there is one letter alone. The
letters' digits are in the order of the alphabet. So the smallest integer is the cheapest way
and, among equals, the one whose audit comes first, and plain minima over the speakers of the
last turn find it.

Integers stay short in long conversations: after ``BLOCK`` turns, a digit that ranks the
speakers by their letters so far takes the letters' place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstar.llm.storage import saved

REROLE, INSERT, DELETE, TRUNCATED = 2, 2, 3, 1
#: What follows the turn of each speaker, by initials; "" is the start.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
SPEAKERS = {"u": "user", "a": "assistant"}
#: Insertions that end a conversation well after the turn of each speaker.
ENDINGS = {"": "", "a": "", "u": "I", "s": "II"}
LETTERS = "DIKR"
SPACE = " \t\n\v\f\r"

BLOCK = 64
_FIELD_BITS = 6
_RANK = _FIELD_BITS * (BLOCK + 1)
_COST = _RANK + 3


def _field(edits: str) -> int:
    """Up to two letters as octal digits, with zeros at the end."""
    return int("".join(str(LETTERS.index(e) + 1) for e in edits).ljust(2, "0"), 8)


@lru_cache(1000)
def _ways(initial: str, gone: bool, truncated: bool) -> list[tuple[str, str, int, int]]:
    """All that can be done at a turn: speaker before, speaker after, cost and letters."""
    ways = []
    for before, inserted in ((s, i) for s in FOLLOWS for i in ("", "I")):
        last, cost = (FOLLOWS[before], INSERT) if inserted else (before, 0)
        ways.append((before, last, cost + DELETE, _field(inserted + "D")))
        if not gone:
            cost += TRUNCATED * truncated
            ways.append((before, FOLLOWS[last], cost + REROLE, _field(inserted + "R")))
            if initial == FOLLOWS[last] or initial == "s" and not last:
                ways.append((before, initial, cost, _field(inserted + "K")))
    return ways


def cheapest_edits(turns: Iterable[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and audit for turns given as initial of the role, whether it must go, and whether it is cut off."""
    best, ranked, blocks = {"": 0}, [""], []
    for n, turn in enumerate(turns):
        if n and n % BLOCK == 0:
            letters = {s: v % (1 << _COST) for s, v in best.items()}
            blocks.append((letters, ranked))
            ranked = sorted(letters, key=letters.get)
            best = {s: (best[s] >> _COST << _COST) + (rank << _RANK) for rank, s in enumerate(ranked)}
        shift, following = _FIELD_BITS * (BLOCK - n % BLOCK), {}
        for before, after, cost, field in _ways(*turn):
            if before in best:
                way = best[before] + (cost << _COST) + (field << shift)
                following[after] = min(way, following.get(after, way))
        best = following
    way = min(v + (INSERT * len(ENDINGS[s]) << _COST) + _field(ENDINGS[s]) for s, v in best.items())
    cost, way, audit = way >> _COST, way % (1 << _COST), []
    while True:
        audit.append("".join(LETTERS[int(d) - 1] for d in f"{way % (1 << _RANK):0{_RANK // 3}o}" if d != "0"))
        if not blocks:
            return cost, "".join(reversed(audit))
        speaker = ranked[way >> _RANK]
        letters, ranked = blocks.pop()
        way = letters[speaker]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, itemgetter(0))


def _to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 200):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


_FAULTS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def _faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def of(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
        said, edits = set(), []
        first = last = None
        n = dict.fromkeys(("numbers", "blank", "duplicate", "truncated", "illegal"), 0)
        for _, turn, role, text in turns:
            if turn is not None:
                first, n["numbers"] = turn if first is None else first, n["numbers"] + (turn != last)
                last = turn
            end = text.rstrip(SPACE)[-1:]
            # A digest stands for what was said, so that long texts aren't kept.
            words = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
            fault = "blank" if not end else "duplicate" if words in said else "truncated" if end not in ".!?" else None
            said.add(words)
            if fault:
                n[fault] += 1
            if edits and edits[-1][0] + role[:1] not in ("su", "ua", "au"):
                n["illegal"] += 1
            edits.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        gaps = 0 if first is None else last - first + 1 - n["numbers"]
        return conv_id, gaps, n["blank"], n["duplicate"], n["truncated"], n["illegal"], *cheapest_edits(edits)

    return _to_batches((of(*c) for c in _conversations(batches)), _FAULTS)


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def find_faults(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation in ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), and its repair.

    Turns are taken in the order of ``turn``, NULL first, equal ones by role and text. NULL
    roles and texts count as empty, and rows without ``conv_id`` as one conversation. Columns:
    ``gaps`` (numbers missing between the first and the last turn), turns that are ``blank``,
    else ``duplicate`` (same role and text as an earlier one), else ``truncated`` (no end of a
    sentence at the end), ``illegal`` successions of roles, and ``cost`` and ``audit`` of the
    cheapest repair. An empty table gives an empty result.

    A conversation is read by one task, in order. The task keeps its audit and a digest of
    each turn, but no texts.
    """
    turns = _turns(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    counts = ", ".join(f"{c} long" for c in _FAULTS.names[:-1])
    return saved(turns.mapInArrow(_faults, f"{counts}, audit string"), "conversation-faults")


_REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def of(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
        last, position = "", 0
        for edit in next(rows)[1]:
            turn, role, text = (None, None, "") if edit == "I" else next(rows)[2:]
            if edit != "D":
                last = role[:1] if edit == "K" else FOLLOWS[last]
                yield conv_id, position, turn, role if edit == "K" else SPEAKERS[last], text, edit
                position += 1

    return _to_batches((turn for c in _conversations(batches) for turn in of(*c)), _REPAIRED)


def repair(conversations: DataFrame, faults: DataFrame) -> DataFrame:
    """The turns of ``conversations`` after the repair that :func:`find_faults` has found.

    Returns ``conv_id``, ``position`` from 0, ``turn`` (NULL if inserted), ``role``, ``text``
    and ``edit`` (``K`` kept, ``R`` given to another speaker, ``I`` inserted). The turns of a
    conversation come together and in order. Those that end up empty have no rows.
    """
    audits = faults.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    turns = audits.unionByName(_turns(conversations), allowMissingColumns=True)
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
    return turns.mapInArrow(_edited, "conv_id long, position long, turn long, role string, text string, edit string")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def of(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
        digest = hashlib.sha256()
        for _, position, role, text in turns:
            digest.update(f"{'\n' if position else ''}{role}:{text}".encode())
        return conv_id, digest.hexdigest()

    return _to_batches((of(*c) for c in _conversations(batches)), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))


def checksums(repaired: DataFrame) -> DataFrame:
    """``sha256`` of each conversation's ``role:text`` lines, for turns ordered as :func:`repair` returns them."""
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(_checksums, "conv_id long, sha256 string")
