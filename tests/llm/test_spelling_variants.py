"""Spelling variants against comparisons of all pairs; the words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from natalstar.llm import spelling_variants
from natalstar.llm.spelling_variants import runs, variants, vocabulary


def near(a: str, b: str) -> bool:
    """Exactly one code point inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(n: dict[str, int], times: int = 10) -> dict[str, tuple]:
    form, count = {}, {}
    for a in n:
        found = sorted((-n[b], b) for b in n if near(a, b))
        count[a] = len(found)
        form[a] = found[0][1] if found and n[found[0][1]] >= times * n[a] else None
    result = {}
    for a in n:
        root = a
        while form[root]:
            root = form[root]
        result[a] = (form[a], root, n[a], count[a], n.get(form[a]))
    return result


def made_up(seed: int, alphabet: str, shortest: int) -> dict[str, int]:
    """Words with common beginnings and endings, and edits of them, at very different frequencies."""
    pick = random.Random(seed)
    parts = ["".join(pick.choice(alphabet) for _ in range(pick.randrange(1, 5))) for _ in range(30)]
    words = {"".join(pick.choice(parts) for _ in range(pick.randrange(2, 6))) for _ in range(600)}
    for w in list(words):
        for _ in range(2):
            i = pick.randrange(len(w) + 1)
            words.add(w[:i] + pick.choice(["", pick.choice(alphabet)]) + w[i + pick.randrange(2) :])
    return {w: pick.choice([1, 2, 3, 30, 35, 400, 5000]) for w in sorted(words) if len(w) >= shortest}


@pytest.mark.parametrize(("alphabet", "shortest", "frequent"), [("abé", 7, 5), ("abcdefghÿ", 7, 20), ("ab", 2, 3), ("abcde", 4, 200)])
def test_variants_equal_comparison_of_all(spark, monkeypatch, alphabet, shortest, frequent):
    monkeypatch.setattr(spelling_variants, "FREQUENT", frequent)
    n = made_up(len(alphabet), alphabet, shortest)
    rows = [(w, c, "x", "y") for w, c in n.items()]
    found = variants(spark.createDataFrame(rows, "word string, n long, root string, near string").repartition(3)).collect()
    assert len(found) == len(n)
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == brute(n)


def test_words_of_texts(spark):
    long = "Überall " * 50_000
    texts = [(1, "Die ÉCOLES, die éCOLES; straßen×wege don't", None), (2, None, "a"), (3, "", "b"), (None, long, "c"), (1, "123 \n écolesécoles", "d"), (1, "x" * 5000, "e")]
    words = runs(spark.createDataFrame(texts, "doc_id long, text string, word string"))
    n = Counter(r["word"] for r in words.collect())
    assert n == {"die": 2, "Écoles": 1, "écoles": 1, "straßen×wege": 1, "don": 1, "t": 1, "Überall": 50_000, "écolesécoles": 1, "x" * 5000: 1}
    assert {(r["word"], r["n"]) for r in vocabulary(words).collect()} == {("Überall", 50_000)}


def test_no_words(spark):
    assert variants(vocabulary(runs(spark.createDataFrame([], "doc_id long, text string")))).count() == 0
