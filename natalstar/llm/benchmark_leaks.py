"""Finding benchmark items in documents, also reworded, by latent semantic retrieval.

Words are weighted by their inverse frequency over the passages of all documents. A
distributed randomised SVD of the items' TF-IDF vectors gives the latent space. Windows
over every document, half as long again as the items, are candidates if they hold enough
of an item's rarest words. They are projected into the latent space and compared with the
item. What is left is checked word by word: the longest common subsequence must hold most
of the item, and enough of its answer, the closing sentence.

Neither of the first two steps can lose a window that the last would accept. If most of an
item's words are there, so are some of any few more than may be missing. And the product of
two TF-IDF vectors is at most that of their latent parts plus that of the lengths of what
lies outside, so it can be held against the least product that most of the item's words
give, however many items share the latent space and whatever else the window holds.

The benchmark is a stated set of queries: it is taken in blocks of bounded size, each
compared with all documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstar.llm.storage import saved

#: Items searched for at once.
BLOCK_ITEMS = 5000
#: Dimensions of the latent space, and those drawn besides for precision.
LATENT, EXTRA = 256, 16
#: Items with fewer words can't be told from chance when reworded: all their words must stand side by side.
MIN_REWORDED = 8
#: Words of a passage in which words are counted once for their inverse frequency.
PASSAGE_WORDS = 32
DOCS_AT_ONCE = 500
#: Words of windows projected at once.
WORDS_AT_ONCE = 30_000
#: Lengths of items, rounded up. Windows begin at every quarter of that and are six quarters long.
LENGTHS = [12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512, 768, 1024]
WINDOW_STEPS = 6
#: One in so many of the words that must be there is looked for among the item's rarest.
HITS_OF_NEEDED = 5
#: Part of the vectors' lengths that single precision may take from their product.
ROUNDING = 0.01


def _words(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text``: runs of letters and digits without case."""
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").lower().encode("utf-8", "replace"))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _answer(text: str) -> np.ndarray:
    """The words of the closing sentence."""
    for part in reversed(re.split(r"[.!?\n]+", text)):
        if len(words := _words(part)):
            return words
    return _words(text)


def _place(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Index of each word in the sorted ``vocabulary``, -1 for others."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at, -1)


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` up to its ``end``, one range after the other."""
    size = end - first
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(a):
        where[word] |= 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        if both := row & where.get(word, 0):
            row = ((row + both) | (row - both)) & full
    return len(a) - row.bit_count()


@dataclass
class LatentIndex:
    """Items of one block in the latent space, and where to find them by their rarest words."""

    vocabulary: np.ndarray
    weights: np.ndarray
    basis: np.ndarray
    items: pd.DataFrame
    vectors: np.ndarray
    outside: np.ndarray
    lengths: np.ndarray
    key_items: np.ndarray
    key_ends: np.ndarray

    def windows(self, place: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Candidates among the words at ``place`` of documents with these ``ends``: item, document, first word and end."""
        item, doc, low = self._with_rare_words(place, ends)
        high = np.minimum(low + self.items["span"].to_numpy()[item], ends[doc])
        for some in np.split(np.arange(len(item)), np.flatnonzero(np.diff(np.cumsum(high - low) // WORDS_AT_ONCE)) + 1):
            near = self._near(place, item[some], low[some], high[some])
            yield from zip(*(x[some][near].tolist() for x in (item, doc, low, high)))

    def _with_rare_words(self, place: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, documents and first words of the windows that hold enough of an item's rarest words."""
        hits, step, span = (self.items[c].to_numpy() for c in ("hits", "step", "span"))
        at = np.flatnonzero(place >= 0)
        first, end = self.key_ends[place[at]], self.key_ends[place[at] + 1]
        at, key = np.repeat(at, end - first), _ranges(first, end)
        item, at = np.divmod(np.sort(self.key_items[key] * len(place) + at), len(place))
        last = np.arange(len(at)) + hits[item] - 1
        inside = np.flatnonzero(last < len(at))
        inside = inside[(item[last[inside]] == item[inside]) & (at[last[inside]] - at[inside] < span[item[inside]])]
        item, at, last = item[inside], at[inside], at[last[inside]]
        doc = np.searchsorted(ends, at, side="right")
        start, step, span = np.concatenate([[0], ends])[doc], step[item], span[item]
        found = []
        for back in range(max(WINDOW_STEPS, MIN_REWORDED)):
            low = start + ((at - start) // step - back) * step
            holds = (low >= start) & (last < np.minimum(low + span, ends[doc]))
            found.append((item * len(place) + low)[holds])
        item, low = np.divmod(np.unique(np.concatenate(found)), len(place))
        return item, np.searchsorted(ends, low, side="right"), low

    def _near(self, place: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether the latent vectors allow each window to hold its item."""
        vectors, outside, lengths = self.project(np.repeat(np.arange(len(low)), high - low), place[_ranges(low, high)], len(low))
        most = np.einsum("ij,ij->i", vectors, self.vectors[item]) + outside * self.outside[item]
        return most >= self.items["least"].to_numpy()[item] - ROUNDING * lengths * self.lengths[item]

    def project(self, row: np.ndarray, place: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Latent vectors of texts, the lengths of what lies outside, and of the whole TF-IDF vectors.

        The texts are given by the ``row`` and ``place`` of each word; only those of the vocabulary count.
        """
        pair, count = np.unique((row * len(self.vocabulary) + place)[place >= 0], return_counts=True)
        row, word = np.divmod(pair, len(self.vocabulary))
        value = count * self.weights[word]
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        vectors, squares = np.zeros((rows, self.basis.shape[1]), dtype=np.float32), np.zeros(rows)
        if len(starts):
            vectors[row[starts]] = np.add.reduceat(self.basis[word] * value[:, None].astype(np.float32), starts)
            squares[row[starts]] = np.add.reduceat(value**2, starts)
        return vectors, np.sqrt(np.maximum(squares - np.square(vectors).sum(axis=1), 0)), np.sqrt(squares)


def _frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """Passages that hold each word of ``vocabulary``, and all passages, over whole texts."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, passages = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in batches:
            for i in range(0, len(batch), DOCS_AT_ONCE):
                words = [_words(t) for t in batch["text"].iloc[i : i + DOCS_AT_ONCE]]
                lengths = [-(-len(w) // PASSAGE_WORDS) for w in words]
                offset = passages + np.cumsum([0, *lengths])
                passage = np.concatenate([o + np.arange(len(w)) // PASSAGE_WORDS for o, w in zip(offset, words)])
                place = _place(np.concatenate(words), vocabulary)
                pairs = np.unique((passage * len(vocabulary) + place)[place >= 0])
                found += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                passages = int(offset[-1])
        seen = np.flatnonzero(found)
        yield pd.DataFrame({"word": [-1, *seen], "n": [passages, *found[seen]]})

    table = docs.select("text").mapInPandas(counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    result = np.zeros(len(vocabulary) + 1, dtype=np.int64)
    result[table["word"]] = table["n"]
    return result[:-1], int(result[-1])


def _latent_basis(items: DataFrame, vocabulary: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the items' TF-IDF matrix, by randomised subspace iteration.

    Each pass sums ``A' (A Q)`` over the partitions; only matrices of vocabulary by latent
    dimensions come together.
    """
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(len(vocabulary), min(LATENT + EXTRA, len(vocabulary)))))[0]
    values = np.ones(basis.shape[1])
    for _ in range(3):
        def products(batches: Iterator[pd.DataFrame], basis: np.ndarray = basis) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(basis)
            for batch in batches:
                for text in batch["text"]:
                    word, count = np.unique(_place(_words(text), vocabulary), return_counts=True)
                    value = count * weights[word]
                    length = np.linalg.norm(value) or 1
                    total[word] += np.outer(value / length, (value / length) @ basis[word])
            yield pd.DataFrame({"total": [total.tobytes()]})

        parts = items.select("text").coalesce(8).mapInPandas(products, "total binary").toLocalIterator()
        basis, values, _ = np.linalg.svd(sum(np.frombuffer(p.total).reshape(basis.shape) for p in parts), full_matrices=False)
    return basis[:, (values > 1e-9 * values[0]) & (np.arange(len(values)) < LATENT)].astype(np.float32)


def _index(docs: DataFrame, block: DataFrame, similarity: float) -> LatentIndex | None:
    items = block.toPandas().sort_values(["item_id", "text"]).reset_index(drop=True)
    items["words"] = [_words(t) for t in items["text"]]
    items["answer"] = [_answer(t) for t in items["text"]]
    if items.empty:
        return None
    vocabulary = np.unique(np.concatenate(items["words"].to_list()))
    found, passages = _frequencies(docs, vocabulary)
    weights = np.log((passages + 1) / (found + 1)) + 1e-3
    size = items["words"].map(len).to_numpy()
    lengths = np.array([*LENGTHS, *(2 ** np.arange(11, 40))])
    exact = size < MIN_REWORDED
    items["step"] = np.where(exact, 1, lengths[np.searchsorted(lengths, size)] // 4)
    items["span"] = np.where(exact, size, WINDOW_STEPS * items["step"])
    items["needed"] = np.where(exact, size, np.maximum(np.ceil(similarity * size - 1e-9), 1)).astype(int)
    items["hits"] = -(-items["needed"] // HITS_OF_NEEDED)
    places = [_place(w, vocabulary) for w in items["words"]]
    least, keys = [], []
    for place, needed, hits in zip(places, items["needed"], items["hits"]):
        _, word, count = np.unique(place, return_inverse=True, return_counts=True)
        least.append(np.sort(count[word] * weights[place] ** 2)[:needed].sum())
        keys.append(np.unique(place[np.argsort(-weights[place], kind="stable")][: len(place) - needed + hits]))
    items["least"] = least
    key_words, key_items = np.concatenate(keys), np.repeat(np.arange(len(items)), [len(k) for k in keys])
    key_ends = np.concatenate([[0], np.cumsum(np.bincount(key_words, minlength=len(vocabulary)))])
    none = np.empty(0)
    index = LatentIndex(vocabulary, weights, _latent_basis(block, vocabulary, weights), items, none, none, none,
                        key_items[np.argsort(key_words, kind="stable")], key_ends)
    index.vectors, index.outside, index.lengths = index.project(np.repeat(np.arange(len(items)), size), np.concatenate(places), len(items))
    return index


def _search(docs: DataFrame, index: LatentIndex, answer: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def leaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        item_words, answers, needed = ([*index.items[c]] for c in ("words", "answer", "needed"))
        for batch in batches:
            for i in range(0, len(batch), DOCS_AT_ONCE):
                some = batch.iloc[i : i + DOCS_AT_ONCE]
                words = [_words(t) for t in some["text"]]
                ends = np.cumsum([len(w) for w in words])
                stream = np.concatenate(words)
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for item, doc, low, high in index.windows(_place(stream, index.vocabulary), ends):
                    most = best.get((doc, item), (needed[item] - 1,))[0]
                    if most == len(item_words[item]):
                        continue
                    part, closing = stream[low:high].tolist(), answers[item].tolist()
                    common = common_words(item_words[item].tolist(), part)
                    if common > most and common_words(closing, part) >= answer * len(closing):
                        best[doc, item] = common, low - int(ends[doc]) + len(words[doc])
                rows = [(some["doc_id"].iat[d], index.items["item_id"].iat[k], common / len(item_words[k]), at) for (d, k), (common, at) in best.items()]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word"])

    return docs.select("doc_id", "text").mapInPandas(leaks, "doc_id long, item_id long, similarity double, first_word long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, answer: float = 0.5) -> DataFrame:
    """Items of ``benchmark`` (``item_id``, ``text``) found in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``similarity`` (the part of the item's words that the
    document has in order, at least ``similarity``) and ``first_word`` (where to look, counted
    in words from 0). At least the part ``answer`` of the item's closing sentence must be there
    too. Items with fewer than ``MIN_REWORDED`` words are found where they stand word for word.
    Items without an id or without words are left out; NULL and empty texts have no leaks.
    Repeated rows are found each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    has_words = F.regexp_like("text", F.lit(r"[A-Za-z0-9\x80-\x{10FFFF}]"))
    items = saved(benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").where(has_words).select(
        F.col("item_id").cast("long").alias("item_id"), "text").distinct(), "benchmark")
    blocks = items.count() // BLOCK_ITEMS + 1
    found = []
    for block in range(blocks):
        index = _index(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), similarity)
        if index:
            found.append(_search(docs, index, answer))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double, first_word long")
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result
