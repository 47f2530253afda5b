"""Finding license statements in texts with ordered signature rules.

The scan is one projection: no row leaves its partition. Texts are normalised, and in those
with any sign of a license the rules whose keyword they hold are matched. A detection that lies within one of higher priority, or within a longer one of
the same priority, is suppressed: "licensed under the Apache License, Version 2.0" is one
finding, not three.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstar.llm.license_rules import SIGNS, rules

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: How far a finding of each priority, from 1 to 4, is evidence of a license.
EVIDENCE = [0.5, 0.7, 0.9, 1.0]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _spans(words: Column, rule: Column) -> Column:
    """Where ``rule`` matches: structs of start and end word, from the marked ``words``."""
    def at(mark: str) -> Column:
        return F.filter(F.transform(words, lambda w, i: F.when(w.contains(mark), i)), lambda i: i.isNotNull())

    return F.zip_with(at("\x01"), at("\x02"), lambda start, end: F.struct(
        start.alias("start"), end.alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label")))


def _detections(normal: Column) -> Column:
    """The spans of every rule that matches the normalised text; no rules if it has no sign of a license."""
    none = F.array().cast("array<array<struct<start:int,end:int,priority:int,label:string>>>")
    table = F.array(*(F.struct(F.lit(p).alias("priority"), F.lit(label).alias("label"), F.lit(f" {k}").alias("keyword"),
                               F.lit(f"(?<= )({pattern})(?= )").alias("pattern")) for p, label, k, pattern in rules()))
    return _let(normal, lambda text: F.when(reduce(or_, map(text.contains, SIGNS)), F.transform(
        F.filter(table, lambda r: text.contains(r["keyword"]) & F.regexp_like(text, r["pattern"])),
        lambda r: _let(F.split(F.trim(F.regexp_replace(text, r["pattern"], F.lit("\x01$1\x02"))), " "), lambda words: _spans(words, r)))).otherwise(none))


def _unsuppressed(spans: Column, n_rules: Column) -> Column:
    """The ``spans`` of ``n_rules`` rules that lie in none of higher priority, and in no longer one of the same.

    Sorted by start, longer ones first, a span comes after all that hold it, and they start at most
    the length of the longest span before it. A rule matches once at most from any word, so that many
    words times the rules are all the neighbours to look at, however many findings a text has.
    """
    def holds(h: Column, s: Column) -> Column:
        return (h["end"] >= s["end"]) & ((h["priority"] > s["priority"]) | (
            (h["priority"] == s["priority"]) & (h["end"] - h["start"] > s["end"] - s["start"])))

    order = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), (-s["priority"]).alias("rank"), s.alias("span"))))
    reach = F.array_max(F.transform(spans, lambda s: s["end"] - s["start"] + 1)) * n_rules
    return _let(F.struct(F.transform(order, lambda o: o["span"]).alias("spans"), reach.alias("reach")), lambda all_: F.filter(
        all_["spans"], lambda s, i: ~F.exists(
            F.slice(all_["spans"], F.greatest(i - all_["reach"], F.lit(0)) + 1, F.least(i, all_["reach"])), lambda h: holds(h, s))))


def scan(docs: DataFrame) -> DataFrame:
    """License findings in every row of ``docs`` (``doc_id``, ``text``).

    Words are runs of ASCII letters, digits and all non-ASCII characters, counted from 0.
    Returns ``doc_id``, ``n_words``, ``phrases`` (every place of a base phrase) and
    ``findings`` (what is left after suppression), both arrays of structs ``start``,
    ``end`` (words, inclusive), ``priority`` and ``label``, and ``score``: the evidence of the
    strongest finding, 0 without any. NULL and empty texts have no words and no findings.
    """
    text = F.coalesce("text", F.lit(""))
    normal = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), GAP, " ")), F.lit(" "))
    found = _let(_detections(normal), lambda by_rule: _let(F.flatten(by_rule), lambda spans: F.struct(
        F.filter(spans, lambda s: s["priority"] == 1).alias("phrases"), _unsuppressed(spans, F.size(by_rule)).alias("findings"))))
    strongest = F.array_max(F.transform("findings", lambda s: s["priority"]))
    return docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), found.alias("found")).select(
        "doc_id", "n_words", "found.phrases", "found.findings").withColumn(
        "score", F.when(F.size("findings") > 0, F.element_at(F.array(*map(F.lit, EVIDENCE)), strongest)).otherwise(0.0))


def digest(found: DataFrame) -> DataFrame:
    """One flat row per row of :func:`scan`: counts, first and last phrase, and the labels as text.

    ``labels`` holds those of the findings and of all base phrases.
    """
    def names(*spans: str) -> Column:
        labels = F.concat(*(F.transform(s, lambda x: x["label"]) for s in spans))
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.transform("phrases", lambda s: s["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names("phrases").alias("base_labels"),
        names("phrases", "findings").alias("labels"), "score")
