"""Near-duplicate documents by SimHash, joined on deletion variants.

A fingerprint of 64 bits is cut into two halves. If two fingerprints differ in at most
two bits, one of the halves differs in at most one. So each half is indexed once for
each of its bits with that bit blanked: two fingerprints that agree so far share such a
variant. Pairs that share one are verified on all bits.

A variant can be shared by a crowd of fingerprints, as thousands of near copies produce.
Their pairs are not listed. Each of the crowd is keyed by all fingerprints one bit away
instead: two fingerprints are at most two bits apart exactly if they share such a
neighbour, so everyone at a neighbour is linked to one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstar.llm.components import connected_components
from natalstar.llm.storage import saved

#: Shingles hashed at a time, so that the memory needed doesn't grow with a text.
BLOCK = 100_000

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a whole text, as a signed 64-bit integer.

    Words are separated by ASCII white space, A-Z are lower-cased, and every shingle
    counts as often as it occurs. A text with fewer words is one shingle; one without
    words has fingerprint 0. A bit is set if it is set in over half of the hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    ones = np.zeros(64, dtype=np.int64)
    while len(hashes := np.fromiter(map(_hash, islice(shingles, BLOCK)), dtype="<u8")):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint, of every row of ``docs``."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"]), dtype=np.int64, count=len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "bits": bits})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(of_batches, "doc_id long, bits long")


def links(bits: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct fingerprints ``bits`` at most ``max_bits`` (1 or 2) apart.

    Every link is between fingerprints that near; a crowd gets enough of its links to stay connected.
    """
    if max_bits not in (1, 2):
        raise ValueError("the variants find fingerprints that differ in one or two bits")
    bit = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")
    half = F.when(F.col("bit") < 32, F.lit(0xFFFFFFFF)).otherwise(F.lit(-(1 << 32)))
    one = F.expr("shiftleft(1L, bit)")
    variants = bits.select("bits", bit).select(
        "bits", "bit", F.col("bits").bitwiseAND(half).bitwiseAND(F.bitwise_not(one)).alias("rest"))
    # Few variants are shared: equal ones come together first, as hash tables of whole input splits would fill the memory.
    shared = saved(variants.repartition("bit", "rest").groupBy("bit", "rest").agg(
        F.count("*").alias("n"), F.min("bits").alias("a"), F.max("bits").alias("b")).where("n > 1"), "variants")
    pairs = shared.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")
    # A merge join at every size: the variants are many times the fingerprints.
    crowd = variants.join(shared.where("n > 2").select("bit", "rest").hint("merge"), ["bit", "rest"], "left_semi").select("bits").distinct()
    return pairs.unionAll(_neighbours(crowd) if max_bits == 2 else _neighbours(crowd).where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) == 1)).distinct()


def _neighbours(crowd: DataFrame) -> DataFrame:
    """Links between the fingerprints that have a neighbour, one bit away, in common.

    Which bit leads from the neighbour to a fingerprint names it, so the group at a neighbour
    is a mask of 64 bits, however many documents there are.
    """
    flipped = crowd.select("bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        F.col("bits").bitwiseXOR(F.expr("shiftleft(1L, bit)")).alias("near"), F.expr("shiftleft(1L, bit)").alias("flips"), F.lit(False).alias("itself"))
    groups = flipped.unionAll(crowd.select(F.col("bits").alias("near"), F.lit(0).cast("long").alias("flips"), F.lit(True).alias("itself"))).repartition("near").groupBy(
        "near").agg(F.bit_or("flips").alias("flips"), F.bool_or("itself").alias("itself"))
    groups = groups.where(F.bit_count("flips") + F.col("itself").cast("int") > 1)
    members = F.transform(F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("flips", i) == 1),
                          lambda i: F.col("near").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    members = F.when(F.col("itself"), F.array_append(members, F.col("near"))).otherwise(members)
    return groups.select(members.alias("all")).select(F.element_at("all", -1).alias("a"), F.explode("all").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of near-duplicate ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per row of ``docs``: ``doc_id``, ``bits`` (the fingerprint) and
    ``component_id``, the smallest ``doc_id`` that links lead to, its own included. NULL
    and empty texts share fingerprint 0. A group in which no row has an id gets NULL.
    """
    marked = saved(fingerprints(docs, shingle_words), "fingerprints")
    classes = saved(marked.groupBy("bits").agg(F.min("doc_id").alias("lowest")), "fingerprint-classes")
    roots = connected_components(links(classes.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    placed = classes.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    groups = placed.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = placed.select("bits", "root").join(groups, "root").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")
