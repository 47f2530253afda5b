"""Words of a corpus that differ in one letter, found with an index of variable-length grams.

**Dictionary.** Grams that are frequent in the vocabulary are kept, and are always extended by
the next letter; a rare gram isn't, nor is one of half a word's length. So the gram that starts
at a letter is settled by its own letters alone.

**Index.** Every word is decomposed into the grams that start at each of its letters, and
listed under each with its place and the word's length.

**Merging.** One edit affects only the grams over one place in the word. Among any grams that
no single place lies in, two don't overlap. So the affected ones of two such grams are one at
most, the other stands in the near word as well, and merging the lists of the rarest two finds
all near words. The parity of each letter's count sorts out most of the others, and the edit
distance decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstar.llm.storage import forget, saved, saved_at

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
#: Grams in more places than this are extended.
FREQUENT = 200
#: Most grams in the dictionary; in larger vocabularies, a gram must be more frequent to be in it.
DICTIONARY_SIZE = 200_000


def runs(texts: DataFrame) -> DataFrame:
    """The runs of Latin letters in ``text``, in lower case if from A to Z, as column ``word`` beside the other columns."""
    word = F.col("word")
    lower = F.when(F.lower(word) == word, word).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))
    others = [c for c in texts.columns if c not in ("text", "word")]
    return texts.select(*others, F.explode(F.regexp_extract_all("text", F.lit("([A-Za-zÀ-ÿ]+)"))).alias("word")).withColumn("word", lower)


def vocabulary(words: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """Distinct ``word`` of at least ``shortest`` letters, with the number ``n`` of rows, at least ``fewest``."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def _frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams to extend, with their number of places; fewer than ``DICTIONARY_SIZE``, whatever the vocabulary."""
    sizes = range(SHORTEST_GRAM, LONGEST_GRAM)
    places = [F.greatest(F.length("word") - q + 1, F.lit(0)) for q in sizes]
    total = words.agg(F.sum(sum(places[1:], places[0])).alias("n")).first()["n"] or 0
    grams = words.select(F.explode(F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length("word") - q + 1, F.lit(1))), lambda i, q=q: F.substring("word", i, F.lit(q))) for q in sizes]))).alias("gram"))
    found = grams.groupBy("gram").count().where(F.col("count") > max(FREQUENT, total // DICTIONARY_SIZE))
    return {r["gram"]: r["count"] for r in found.toLocalIterator()}


def decompose(word: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """Places and grams of ``word``, none over ``longest`` letters."""
    grams, shortest = [], min(SHORTEST_GRAM, longest)
    for at in range(len(word) - shortest + 1):
        end = at + shortest
        while end <= len(word) and end - at < longest and word[at:end] in frequent:
            end += 1
        if end <= len(word):
            grams.append((at, word[at:end]))
    return grams


def _rarest_apart(grams: list[tuple[int, str]], frequent: dict[str, int]) -> tuple[tuple[int, str], ...]:
    """The two grams with the fewest places of all that don't overlap."""
    ends = sorted((at + len(g), frequent.get(g, 0), at, g) for at, g in grams)
    best = first = None
    passed = 0
    for at, g in grams:
        while ends[passed][0] <= at:
            first, passed = min(first or ends[passed][1:], ends[passed][1:]), passed + 1
        if first:
            pair = first[0] + frequent.get(g, 0), first[1:], (at, g)
            best = min(best or pair, pair)
    return best[1:]


def _longest(letters: int) -> int:
    """Longest gram for comparing words of this length with equal and longer ones: an edit leaves so many letters in a row."""
    return min(LONGEST_GRAM, letters // 2)


_LISTS = "word string, n long, parity long, listed array<string>, merged array<string>"


def _index(frequent: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Where each word is listed, and the lists that hold its near words of equal length or one letter more."""

    def lists(word: str) -> tuple[int, list[str], list[str]]:
        size, parity = len(word), 0
        for letter in word:
            parity ^= 1 << ord(letter) % 61
        grams = decompose(word, _longest(size), frequent)
        shorter = grams if _longest(size - 1) == _longest(size) else decompose(word, _longest(size - 1), frequent)
        listed = [f"{size} {at} {g}" for at, g in grams] + [f"{size - 1}+{at} {g}" for at, g in shorter]
        merged = [key for at, g in _rarest_apart(grams, frequent) for key in (f"{size} {at} {g}", f"{size}+{at} {g}", f"{size}+{at + 1} {g}")]
        return parity, listed, merged

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parity, listed, merged = zip(*map(lists, batch.column(0).to_pylist())) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(parity, pa.int64()), pa.array(listed, pa.list_(pa.string())),
                pa.array(merged, pa.list_(pa.string()))], names=["word", "n", "parity", "listed", "merged"])

    return of_batches


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) one edit apart, in both directions, as ``word``, ``near`` and ``near_n``.

    Words need two letters or more, and must be distinct. An edit inserts, deletes or replaces
    one code point. Rows of a ``word`` come together.
    """
    lists = saved(words.select("word", F.col("n").cast("long").alias("n")).mapInArrow(_index(_frequent_grams(words)), _LISTS), "gram-lists")
    # Keys are hashed; a collision only adds words that the distance rules out.
    side = lambda prefix, column: lists.select(
        F.col("word").alias(prefix), F.col("n").alias(f"{prefix}_n"), F.col("parity").alias(f"{prefix}_parity"), F.explode(column).alias("key")).withColumn("key", F.xxhash64("key"))
    few = F.bit_count(F.col("a_parity").bitwiseXOR(F.col("b_parity"))) <= 2
    met = side("a", "merged").withColumnRenamed("key", "a_key").join(
        side("b", "listed"), (F.col("a_key") == F.col("key")) & few & (F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    there = F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n"))
    back = F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))
    # Words of equal length find each other; of others, the shorter one finds the longer.
    pairs = met.select(F.explode(F.when(F.length("a") == F.length("b"), F.array(there)).otherwise(F.array(there, back))).alias("pair")).select("pair.*")
    return pairs.repartition("word").dropDuplicates(["word", "near"])


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The common form of every one of ``words`` (``word``, ``n``: distinct, not NULL, of two letters or more).

    ``form`` is the most frequent word one edit away, the first in code-point order among equals,
    if it is at least ``times`` as frequent; else NULL. ``root`` is where forms lead in the end,
    the word itself without one. Also returns ``n_near``, the number of words one edit away,
    and ``form_n``, the form's ``n``.
    """
    words = saved(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.order") >= times * F.col("n")
    formed = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n")), "word-forms")
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    return formed.join(_ends(roots), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _ends(steps: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until no further step leads on; every pass doubles the length of the steps."""
    current, path = saved_at(steps, "word-roots")
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if current.join(onward, "root", "left_semi").isEmpty():
            return current
        following, new_path = saved_at(current.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "word-roots")
        forget(current, path)
        current, path = following, new_path
