"""Document quality by attention over passages.

A document is a bag of passages, and only the document has a label: one passage of junk
can spoil it. Every passage is encoded from its characters and repeated words. A gated
attention network learns which passages matter, and a linear layer scores their weighted
mean. The weights are learned with plain gradient steps on a bounded sample of labelled
documents; scoring reads every passage of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 64
HIDDEN = 16
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Character classes: 0 lower case, 1 upper case, 2 digit, 3 blank, 4 other white space, 5 beyond ASCII, 6 control, then each sign.
CLASSES = 7 + len(PUNCTUATION)
FEATURES = CLASSES + 5


def _class_table() -> np.ndarray:
    table = np.full(256, 6, dtype=np.int64)
    table[128:] = 5
    for number, (low, high) in enumerate([(b"a", b"z"), (b"A", b"Z"), (b"0", b"9")]):
        table[low[0] : high[0] + 1] = number
    table[list(b"\t\n\x0b\x0c\r")] = 4
    table[32] = 3
    table[list(PUNCTUATION)] = np.arange(7, CLASSES)
    return table


_CLASS = _class_table()
_MIX = np.random.default_rng(5).integers(1, 1 << 62, 256, dtype=np.uint64)


def encode(text: str | None) -> np.ndarray:
    """One row of features for every passage of ``text``; a text without words has one row."""
    data = np.frombuffer(b" " + (text or "").encode("utf-8", "replace") + b" ", dtype=np.uint8)
    kind = _CLASS[data]
    blank = (kind == 3) | (kind == 4)
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    n = len(starts)
    if not n:
        return np.zeros((1, FEATURES), dtype=np.float32)
    first = np.arange(0, n, PASSAGE_WORDS)
    passages, words = len(first), np.diff(first, append=n)
    cuts = np.concatenate([[0], starts[first[1:]], [len(data)]])
    sizes = np.diff(cuts)
    of_byte = np.repeat(np.arange(passages) * CLASSES, sizes)
    counts = np.bincount(of_byte + kind, minlength=passages * CLASSES).reshape(passages, CLASSES)
    # Words as sums over their bytes: anagrams look alike, which is good enough to see repeats.
    sums = np.add.reduceat(np.where(blank, np.uint64(0), _MIX[data]), starts)
    of_word = np.repeat(np.arange(passages), words)
    again = [np.bincount(of_word[lag:], weights=sums[lag:] == sums[:-lag], minlength=passages) / words for lag in (1, 2)]
    order = np.lexsort((sums, of_word))
    new = np.concatenate([[True], (np.diff(sums[order]) != 0) | (np.diff(of_word[order]) != 0)])
    distinct = np.bincount(of_word[order], weights=new, minlength=passages) / words
    more = [*again, distinct, np.log(sizes / words), words / PASSAGE_WORDS]
    return np.column_stack([np.sqrt(counts / sizes[:, None]), *more]).astype(np.float32)


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the final layer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def attend(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers over the passages of documents that begin at ``starts``."""
        w = self.weights
        x = (features - self.mean) / self.scale
        of_doc = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(x)))
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (look * gate) @ w["attend"]
        share = np.exp(energy - np.maximum.reduceat(energy, starts)[of_doc])
        share = share / np.add.reduceat(share, starts)[of_doc]
        bag = np.add.reduceat(share[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["score_bias"], -30, 30)))
        return {"x": x, "of_doc": of_doc, "h": h, "look": look, "gate": gate, "share": share, "bag": bag, "score": score}

    def gradients(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        w, a = self.weights, self.attend(features, starts)
        of_doc, h, look, gate, share = a["of_doc"], a["h"], a["look"], a["gate"], a["share"]
        error = (a["score"] - labels) / len(labels)
        to_bag = np.outer(error, w["score"])[of_doc]
        to_share = (h * to_bag).sum(axis=1)
        to_energy = share * (to_share - np.add.reduceat(share * to_share, starts)[of_doc])
        to_gated = np.outer(to_energy, w["attend"])
        to_look, to_gate = to_gated * gate * (1 - look**2), to_gated * look * gate * (1 - gate)
        to_h = (share[:, None] * to_bag + to_look @ w["look"].T + to_gate @ w["gate"].T) * (1 - h**2)
        return {"encode": a["x"].T @ to_h, "encode_bias": to_h.sum(axis=0), "look": h.T @ to_look, "gate": h.T @ to_gate,
                "attend": (look * gate).T @ to_energy, "score": a["bag"].T @ error, "score_bias": error.sum(keepdims=True)}


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int = 300, rate: float = 0.02) -> AttentionModel:
    """A model fitted with Adam on all ``bags`` at once; without any, it scores every document 0.5."""
    draw = np.random.default_rng(17).normal
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "look": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "attend": (HIDDEN,), "score": (HIDDEN,), "score_bias": (1,)}
    weights = {k: draw(0, 0.2, s) if len(bags) and "bias" not in k else np.zeros(s) for k, s in shapes.items()}
    if not len(bags):
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), weights)
    features = np.concatenate(bags).astype(np.float64)
    lengths = np.array([len(b) for b in bags])
    starts = np.cumsum(lengths) - lengths
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 0.01, weights)
    slow, fast = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in model.gradients(features, starts, labels).items():
            g = g + 1e-4 * weights[k]
            slow[k] = 0.9 * slow[k] + 0.1 * g
            fast[k] = 0.999 * fast[k] + 0.001 * g**2
            weights[k] -= rate * slow[k] / (1 - 0.9**step) / (np.sqrt(fast[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = 4000, sample_passages: int = 64) -> AttentionModel:
    """Learn quality from ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``sample_docs`` labelled documents are used, picked by a hash of the id, and of
    each at most ``sample_passages`` passages, evenly spread. Rows with a NULL id or label are
    left out.
    """
    picked = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [encode(t) for t in batch["text"]]
            rows = [r[np.unique(np.linspace(0, len(r) - 1, min(len(r), sample_passages)).astype(int))] for r in rows]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "bag": [r.tobytes() for r in rows]})

    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("doc_id", "quality", "text").mapInPandas(
        bags, "doc_id long, quality int, bag binary").toPandas().sort_values(["doc_id", "bag"])
    return train([np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["bag"]], rows["quality"].to_numpy(np.float64))


def score(docs: DataFrame, model: AttentionModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``quality_score``, from 0 to 1, from all passages of ``text``.

    NULL and empty texts are one empty passage. A column named ``quality_score`` in ``keep``
    is replaced.
    """
    keep = [c for c in keep if c != "quality_score"]
    kept = docs.select(*keep, F.col("text").alias("_passages_of"))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [model.attend(encode(t), np.array([0]))["score"][0] for t in batch["_passages_of"]]
            yield batch[keep].assign(quality_score=np.array(scores, dtype=np.float64))

    schema = kept.select(*keep).schema.add("quality_score", "double")
    return kept.mapInPandas(scored, schema)
