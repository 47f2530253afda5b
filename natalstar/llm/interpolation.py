"""Scoring texts with a bigram model by deleted interpolation.

The probability of a word ``w`` after ``v`` mixes three maximum-likelihood estimates,

    a(b) * count(v w) / count(v)  +  b(b) * count(w) / N  +  c(b) / (V + 1),

with weights that depend on ``b``, the bucket of ``count(v)``. Expectation-maximisation
learns them on deleted counts: each training token is predicted from counts that leave
that token out.

Texts meet the counts in three steps, without a row per word. Documents are dealt into
chunks of bounded size; each chunk sends the n-grams it has, sorted, with its training
counts, to the buckets of a hash. A bucket adds up the counts and answers every chunk
with the totals in the order asked. The chunk then knows all counts of its texts. A
frequent n-gram travels once per chunk, so no key is hot.

N-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstar.llm.storage import saved

#: Characters of text in a chunk, on average.
CHUNK_CHARS = 16_000_000
#: Context buckets: powers of two of the context's count.
CONTEXTS = 40
#: Steps of a probability's logarithm to base 2 that EM tells apart.
STEPS = 4
END = np.uint64(xxhash.xxh3_64_intdigest(b"", seed=1))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each text closed by an end, and the tokens per text."""
    hashes, lengths = [], np.empty(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        words = (text or "").encode("utf-8", "replace").lower().split()
        hashes += [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), [END]]
        lengths[i] = len(words) + 1
    return np.concatenate(hashes).astype(np.uint64) if hashes else np.empty(0, np.uint64), lengths


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; a text starts after an end."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    mixed = (before ^ (before >> np.uint64(29))) * _MIX + tokens
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def _chunked(docs: DataFrame) -> DataFrame:
    """``docs`` with ``chunk``, and ``learn`` for those that the model learns from."""
    sized = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n = int(sized // CHUNK_CHARS) + 1
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n)).cast("int")), n


def _requests(n_buckets: int):
    def of_chunk(docs: pd.DataFrame) -> pd.DataFrame:
        tokens, lengths = _tokens(docs["text"])
        learn = np.repeat(docs["learn"].to_numpy(dtype=bool), lengths)
        rows = []
        for order, grams in ((1, tokens), (2, _pairs(tokens))):
            distinct, at = np.unique(grams, return_inverse=True)
            seen = np.bincount(at[learn], minlength=len(distinct)).astype(np.uint32)
            edges = np.searchsorted(distinct, _edges(n_buckets))
            for bucket, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
                if hi > lo:
                    rows.append((bucket, int(docs["chunk"].iat[0]), order, _squeeze(np.diff(distinct[lo:hi], prepend=np.uint64(0))), _squeeze(seen[lo:hi])))
        return pd.DataFrame(rows, columns=["bucket", "chunk", "gram", "keys", "counts"])

    return of_chunk


def _edges(n_buckets: int) -> np.ndarray:
    """Bounds that cut the range of hashes into equal buckets."""
    return np.array([(i << 64) // n_buckets for i in range(n_buckets)] + [(1 << 64) - 1], dtype=np.uint64)


def _squeeze(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes, which keeps leading zeros cheap."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return zstandard.ZstdCompressor(level=1).compress(planes)


def _expand(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _answers(asked: pd.DataFrame) -> pd.DataFrame:
    """The totals over all chunks of the n-grams in one bucket, for each chunk in its order."""
    rows = []
    for order, group in asked.groupby("gram"):
        keys = [np.cumsum(_expand(k, np.uint64), dtype=np.uint64) for k in group["keys"]]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, weights=np.concatenate([_expand(c, np.uint32) for c in group["counts"]]), minlength=len(distinct)).astype(np.uint64)
        tokens, types = (int(total.sum()), int((total > 0).sum())) if order == 1 else (0, 0)
        ends = np.cumsum([len(k) for k in keys])
        for i, (chunk, k, end) in enumerate(zip(group["chunk"], keys, ends)):
            rows.append((int(chunk), int(asked["bucket"].iat[0]), int(order), _squeeze(total[at[end - len(k) : end]]), tokens * (i == 0), types * (i == 0)))
    return pd.DataFrame(rows, columns=["chunk", "bucket", "gram", "totals", "tokens", "types"])


_COUNTED = "doc_id long, learn boolean, n_tokens long, n_known long, log_counts double, ones binary, twos binary"


def _counted(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Every text of a chunk with the training counts of its words and word pairs."""
    if docs.empty:
        return pd.DataFrame(columns=[c.split()[0] for c in _COUNTED.split(", ")])
    tokens, lengths = _tokens(docs["text"])
    found = []
    for order, grams in ((1, tokens), (2, _pairs(tokens))):
        totals = [_expand(t, np.uint64) for t in answers[answers["gram"] == order].sort_values("bucket")["totals"]]
        found.append(np.concatenate(totals)[np.unique(grams, return_inverse=True)[1]])
    ones, twos = found
    starts = np.cumsum(lengths) - lengths
    spans = list(zip(starts, starts + lengths))
    return pd.DataFrame({
        "doc_id": docs["doc_id"].astype("Int64"), "learn": docs["learn"], "n_tokens": lengths,
        "n_known": np.add.reduceat((ones > 0).astype(np.int64), starts),
        "log_counts": np.add.reduceat(np.log10(ones + 1.0), starts),
        "ones": [_squeeze(ones[a:b]) for a, b in spans], "twos": [_squeeze(twos[a:b]) for a, b in spans]})


def _estimates(row, tokens: int, ends: int, left_out: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context bucket, pair estimate and word estimate of every token, ``left_out`` taken off each count."""
    ones = _expand(row.ones, np.uint64).astype(np.float64)
    twos = _expand(row.twos, np.uint64).astype(np.float64)
    context = np.concatenate([[ends], ones[:-1]]) - left_out
    bucket = np.minimum(np.log2(np.maximum(context, 0) + 1).astype(np.int64), CONTEXTS - 1)
    return bucket, (twos - left_out) / np.maximum(context, 1), (ones - left_out) / max(tokens - left_out, 1)


def _weights(counted: DataFrame, tokens: int, types: int, ends: int, rounds: int = 50) -> np.ndarray:
    """Mixture weights per context bucket, learned on the deleted counts of all training tokens."""

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_estimates(r, tokens, ends, 1) for r in batch.itertuples()]
            if found:
                bucket, pair, word = map(np.concatenate, zip(*found))
                cell, n = np.unique((bucket * 1000 + _level(pair)) * 1000 + _level(word), return_counts=True)
                yield pd.DataFrame({"cell": cell, "n": n})

    seen = counted.where("learn").select("ones", "twos").mapInPandas(cells, "cell long, n long")
    # At most one row per bucket and pair of levels, whatever the input.
    table = seen.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cell, n = table["cell"].to_numpy(np.int64), table["n"].to_numpy(np.float64)
    bucket = cell // 1_000_000
    parts = np.stack([_value(cell // 1000 % 1000), _value(cell % 1000), np.full(len(cell), 1 / (types + 1))])
    weights = np.full((3, CONTEXTS), 1 / 3)
    for _ in range(rounds):
        share = weights[:, bucket] * parts
        share *= n / share.sum(axis=0)
        # One imagined token for each part keeps rare buckets from certainty.
        sums = np.stack([np.bincount(bucket, weights=s, minlength=CONTEXTS) for s in share]) + 1
        weights = sums / sums.sum(axis=0)
    return weights


def _level(p: np.ndarray) -> np.ndarray:
    """0 for probability 0, else 1 to 999, a step for each fraction of a halving."""
    return np.where(p > 0, np.clip(np.rint(-np.log2(np.maximum(p, 1e-60)) * STEPS) + 1, 1, 999), 0).astype(np.int64)


def _value(level: np.ndarray) -> np.ndarray:
    return np.where(level > 0, 2.0 ** (-(level - 1) / STEPS), 0.0)


def score(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all ``docs`` (``doc_id``, ``text``, ``learn``: boolean).

    The model learns from the rows with ``learn``. Tokens are the words between ASCII white
    space, A-Z lower-cased, and one end per text; NULL and empty texts are an end alone.
    Returns per row ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens with a training
    count), ``train_tokens``, ``base_score`` (words alone, one added to each count) and
    ``score`` (the interpolated model). If nothing is there to learn from, every token has
    probability 1 in ``base_score`` and a fixed mixture share in ``score``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("learn", F.lit(False)).alias("learn"))
    chunked, n = _chunked(docs)
    requests = chunked.groupBy("chunk").applyInPandas(
        _requests(n), "bucket int, chunk int, gram int, keys binary, counts binary")
    answers = saved(requests.groupBy("bucket").applyInPandas(
        _answers, "chunk int, bucket int, gram int, totals binary, tokens long, types long"), "ngram-totals")
    counted = saved(chunked.groupBy("chunk").cogroup(
        answers.select("chunk", "bucket", "gram", "totals").groupBy("chunk")).applyInPandas(
        lambda d, a: _counted(d, a), _COUNTED), "counted-texts")
    tokens, types = (int(x or 0) for x in answers.agg(F.sum("tokens"), F.sum("types")).first())
    ends = docs.where("learn").count()
    weights = _weights(counted, tokens, types, ends)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.empty(len(batch))
            for i, row in enumerate(batch.itertuples()):
                bucket, pair, word = _estimates(row, tokens, ends, 0)
                a, b, c = weights[:, bucket]
                scores[i] = np.log10(a * pair + b * word + c / (types + 1)).sum()
            yield batch.drop(columns=["ones", "twos", "log_counts"]).assign(
                train_tokens=tokens, score=scores,
                base_score=batch["log_counts"] - batch["n_tokens"] * np.log10(tokens + types + 1))

    return counted.mapInPandas(
        scored, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
