"""Plain-Python versions of what the corpus operators return, one row or pair at a time."""

from __future__ import annotations

import base64
import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import xxhash


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def components(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each node is connected to."""
    parent = {n: n for n in nodes}

    def top(n: int) -> int:
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def simhash(text: str | None, k: int = 3) -> int:
    w = words(text)
    shingles = [b" ".join(w[i : i + k]) for i in range(len(w) - k + 1)] or ([b" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def simhash_components(docs: dict[int, str | None], bits: int = 2) -> dict[int, int]:
    ids, marks = list(docs), np.array([simhash(t) for t in docs.values()], dtype=np.uint64)
    links = [(ids[i], ids[j]) for i in range(len(ids)) for j in np.flatnonzero(np.bitwise_count(marks[i] ^ marks[:i]) <= bits)]
    return components(ids, links)


def vector_groups(rows: list[tuple], cosine: float = 0.98) -> dict[int, tuple[int, int]]:
    """``vec_id`` to number of links and component, for rows of (vec_id, embedding, label) with distinct ids."""
    fine = [(i, np.array(v, float) / np.linalg.norm(np.array(v, float)), label) for i, v, label in rows
            if label is not None and v is not None and None not in list(v) and np.isfinite(np.array(v, float)).all() and np.any(np.array(v, float))]
    links = [(a, b) for x, (a, u, p) in enumerate(fine) for b, v, q in fine[:x] if p == q and len(u) == len(v) and u @ v >= cosine]
    n = Counter(i for link in links for i in link)
    found = components([r[0] for r in rows], links)
    return {i: (n[i], found[i]) for i in found}


def source_targets(sizes: list[tuple[str | None, int]], weights: list[int], cap: int) -> dict[str | None, float]:
    """Targets by capping and sharing out again until none is above."""
    total: Counter = Counter()
    for source, size in sizes:
        total[source] += size
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped: set = set()
    while True:
        left = sum(total.values()) - sum(cap * total[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        target = {s: cap * total[s] if s in capped else left * weight[s] / free for s in order}
        above = {s for s in order if s not in capped and target[s] > cap * total[s]}
        if not above:
            return target
        capped |= above


def base_scores(docs: list[tuple[int, str | None, bool]]) -> dict[int, tuple[int, int, int, float]]:
    """``doc_id`` to tokens, known tokens, training tokens and the score of words alone."""
    count = Counter(t for _, text, learn in docs if learn for t in [*words(text), None])
    n, v = sum(count.values()), len(count)
    result = {}
    for doc_id, text, _ in docs:
        tokens = [*words(text), None]
        result[doc_id] = (len(tokens), sum(count[t] > 0 for t in tokens), n, sum(math.log10((count[t] + 1) / (n + 1 * (v + 1))) for t in tokens))
    return result


def phrase_places(text: str | None, phrases: dict[str, str]) -> tuple[int, list[tuple[int, str]]]:
    """Number of words, and the start and label of every place of a phrase."""
    w = "".join(c if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in text or "").split(" ")
    w = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in x) for x in w if x]
    return len(w), [(i, label) for label, p in phrases.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]


def archive(pages: dict[int, str | None]) -> dict[int, tuple[int, str, str, int | None]]:
    """``page_id`` to payload bytes, digest, record type and page revisited."""
    first: dict[bytes, int] = {}
    for page_id, html in pages.items():
        data = (html or "").encode()
        first[data] = min(first.get(data, page_id), page_id)
    result = {}
    for page_id, html in pages.items():
        data = (html or "").encode()
        same = first[data] == page_id
        result[page_id] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if same else "revisit", None if same else first[data])
    return result


def token_places(docs: dict[int, str | None], tokenizer, end_id: int) -> dict[int, tuple[int, int, int]]:
    """``doc_id`` to ids before it, number of ids and their crc32, each text encoded as a whole."""
    result, start = {}, 0
    for doc_id in sorted(docs):
        ids = [*tokenizer.encode(docs[doc_id] or "", add_special_tokens=False).ids, end_id]
        result[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    return result
