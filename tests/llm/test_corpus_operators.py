"""The corpus operators on small tables built here, odd rows included, against plain-Python versions.

All texts, pages and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import cycle

import expected
import numpy as np
import pytest

from natalstar.llm import (
    benchmark_leaks, interpolation, jobs, license_rules, license_scan, passage_quality, simhash_groups, site_lines, source_mix, token_files, vector_groups, warc_segments)
from natalstar.llm.components import connected_components

RNG = np.random.default_rng(4)
VOCABULARY = ["the", "of", "and", *("".join(RNG.choice(list("abcdeiorstuéü"), 6)) for _ in range(400))]


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, n))


LONG = prose(30_000)
TEXTS = [prose(80), prose(60).upper(), None, "", " \t\n", "one", "one two", LONG, *(prose(int(n)) for n in RNG.integers(20, 300, 60))]
TEXTS += [TEXTS[0], TEXTS[0] + " end", TEXTS[8] + " x", None, "İK ſ word,word. it's <|endoftext|> 12 34", "A<|ENDOFTEXT|>b <|StartOfText|> <|startoftext|>Ab ABC Abc"]
#: Columns beside those an operator needs, named like some that operators add.
EXTRA = "size long, bits long, component_id long, source string, rate double, lines string"
DOCS = [(i, t, 1, 2, 3, [None, "b", "a", "hot", "hot", "hot"][i % 6], 0.5, "x") for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, " + EXTRA


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def unnamed(spark):
    """Rows without ids, and one row twice."""
    return spark.createDataFrame([(None, "some text here", *DOCS[0][2:]), (None, None, *DOCS[0][2:]), DOCS[0], DOCS[0]], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (500, 400), (400, 500), (None, 4)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    nodes = {n for link in links for n in link if n is not None}
    want = expected.components(list(nodes), [k for k in links if None not in k])
    assert {r.node: r.root for r in found.collect()} == {n: r for n, r in want.items() if n != r}


def test_simhash_groups(docs, nothing, unnamed):
    found = by_id(simhash_groups.near_duplicates(docs))
    want = expected.simhash_components({r[0]: r[1] for r in DOCS})
    assert {i: r.component_id for i, r in found.items()} == want
    assert all(r.bits % (1 << 64) == expected.simhash(TEXTS[i]) for i, r in found.items())
    assert simhash_groups.near_duplicates(nothing).count() == 0
    assert Counter(r.component_id for r in simhash_groups.near_duplicates(unnamed).collect()) == {None: 2, 0: 2}


@pytest.mark.parametrize("bits", [1, 2])
def test_links_join_crowded_fingerprints(spark, bits):
    centres = RNG.integers(-(1 << 62), 1 << 62, 40)
    marks = {int(c) for c in centres}
    for c in centres[:4]:  # dense crowds, as many near copies give
        marks |= {int(c ^ np.int64(np.bitwise_or.reduce(np.int64(1) << RNG.integers(0, 63, n)))) for n in RNG.integers(1, 5, 300)}
    marks = sorted(marks)
    unsigned = np.array(marks, dtype=np.int64).view(np.uint64)
    near = [(marks[i], marks[j]) for i in range(len(marks)) for j in np.flatnonzero(np.bitwise_count(unsigned[i] ^ unsigned[:i]) <= bits)]
    found = simhash_groups.links(spark.createDataFrame([(m,) for m in marks], "bits long"), bits).collect()
    assert {tuple(sorted(r)) for r in found} <= {tuple(sorted(n)) for n in near}
    assert expected.components(marks, [tuple(r) for r in found]) == expected.components(marks, near)


def test_source_mix(docs, nothing, unnamed):
    found = by_id(source_mix.mix(docs, [5, 2, 1], rows_per_bin=5))
    sizes = {i: len(expected.words(t)) for i, t in enumerate(TEXTS)}
    targets = expected.source_targets([(r[5], sizes[r[0]]) for r in DOCS], [5, 2, 1], 3)
    taken = Counter()
    for i, row in found.items():
        assert row["size"] == sizes[i] and row.target == pytest.approx(targets[DOCS[i][5]])
        assert row.taken == row.copies * row["size"] <= 3 * row["size"]
        taken[row.source] += row.taken
    largest = {s: max(sizes[r[0]] for r in DOCS if r[5] == s) for s in targets}
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in targets)
    assert found == by_id(source_mix.mix(docs.repartition(3), [5, 2, 1], rows_per_bin=5))
    assert source_mix.mix(nothing, [5, 2, 1]).count() == 0
    assert source_mix.mix(unnamed, [5, 2, 1]).count() == 4


def test_rates_meet_the_targets(spark):
    rows = [(s, int(n)) for s, k in (("a", 900), ("b", 300), (None, 50)) for n in RNG.lognormal(5, 1.5, k)]
    sizes = spark.createDataFrame(rows, "source string, size long")
    solved = source_mix.tilts(sizes, source_mix.targets(sizes, [1, 2, 9], 3), 3).collect()
    for row in solved:
        own = np.array([n for s, n in rows if s == row.source and n])
        expected_words = (own * np.minimum(3, np.exp(row.tilt * np.sqrt(own / row["mean"])))).sum()
        assert expected_words == pytest.approx(row.target, rel=1e-5)


def test_token_files(spark, docs, nothing, unnamed, scratch):
    from tokenizers import Tokenizer

    def stored(df, name):
        token_files.write(df, jobs.tokenizer_file(), 1, f"{scratch}/tokens-{name}")
        return token_files.digests(token_files.read(spark, f"{scratch}/tokens-{name}"))

    want = expected.token_places({r[0]: r[1] for r in DOCS}, Tokenizer.from_file(jobs.tokenizer_file()), 1)
    assert {i: (r.start, r.n_tokens, r.ids_crc32) for i, r in by_id(stored(docs, "docs")).items()} == want
    assert stored(nothing, "none").count() == 0
    assert sorted(r.start for r in stored(unnamed, "unnamed").collect())[:2] == [0, 1]


@pytest.mark.parametrize("n", [0, 1, token_files.BLOCK_IDS, 3 * token_files.BLOCK_IDS + 5])
def test_planes_round_trip(n):
    ids = RNG.integers(0, 1 << 32, n, dtype=np.uint64).astype("<u4")
    chunks, data = token_files.pack(ids)
    assert len(chunks) == token_files.PLANES * -(-n // token_files.BLOCK_IDS) and (token_files.unpack(chunks, data) == ids).all()


def test_language_model(docs, nothing, unnamed, monkeypatch):
    monkeypatch.setattr(interpolation, "CHUNK_CHARS", 50_000)
    learn = {i: zlib.crc32(str(i).encode()) % 7 != 2 for i in range(len(TEXTS))}
    found = by_id(interpolation.score(docs.withColumn("learn", jobs.fold(docs.doc_id, 7) != 2)))
    for i, want in expected.base_scores([(i, t, learn[i]) for i, t in enumerate(TEXTS)]).items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == want[:3]
        assert found[i].base_score == pytest.approx(want[3])
        assert found[i].learn == learn[i] and found[i].score < 0
    held_out = [r for r in found.values() if not r.learn]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert interpolation.score(nothing.selectExpr("*", "true AS learn")).count() == 0
    assert interpolation.score(unnamed.selectExpr("*", "CAST(NULL AS boolean) AS learn")).count() == 4


LICENSED = [
    "Licensed under the Apache License, Version 2.0.", "all-Rights\nreserved, CC BY-NC 4.0; cc by", "GNU General Public License, version 3",
    "SPDX-License-Identifier: MIT", "ccxby cc-bye general public licensee", "é cc by é cc  by", None, "", "cc by " * 3000, "Kelvin K cc by"]


def test_license_scan(spark, nothing, unnamed):
    texts = spark.createDataFrame(list(enumerate(LICENSED)), "doc_id long, text string")
    found = by_id(license_scan.digest(license_scan.scan(texts)))
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
    for i, text in enumerate(LICENSED):
        n, places = expected.phrase_places(text, phrases)
        starts = [p for p, _ in places]
        assert (found[i].n_words, found[i].n_base) == (n, len(places))
        assert (found[i].first_word, found[i].last_word) == (min(starts, default=None), max(starts, default=None))
        assert found[i].base_labels == ",".join(sorted({p for _, p in places}))
    assert [found[i].labels for i in range(4)] == ["apache-2.0", "cc-by,cc-by-nc,reserved", "gpl,gpl-3.0", "mit"]
    assert [found[i].score for i in (0, 3, 4, 7)] == [0.9, 1.0, 0.0, 0.0]
    findings = by_id(license_scan.scan(texts))[0].findings
    assert [(f.start, f.end, f.label) for f in findings] == [(0, 7, "apache-2.0")]
    assert license_scan.scan(nothing).count() == 0 and license_scan.scan(unnamed).count() == 4


def wordings(pattern: str) -> set[str]:
    """Texts that a rule's pattern matches, one at least for every alternative."""
    if group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        options = group[1].split("|") + [""] * bool(group[2])
        return set().union(*(wordings(pattern[: group.start()] + o + pattern[group.end() :]) for o in options))
    plain = re.sub(r"\[(.)[^]]*\]", r"\1", pattern.replace(".{1,80}?", "somebody"))
    return {re.sub(r"(.)\?", r"\1", plain), re.sub(r".\?", "", plain)}


def test_every_license_rule_matches_wrapped_and_punctuated_text(spark):
    rules = [(label, pattern) for priority, label, _, pattern in license_rules.rules() if priority != 3]
    cases = [(label, text.split()) for label, pattern in rules for text in sorted(wordings(pattern))]
    rows = [(i, "".join(w.title() + gap for w, gap in zip(words, cycle(["\n", "-", ", "])))) for i, (_, words) in enumerate(cases)]
    found = by_id(license_scan.digest(license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))))
    assert [(label, words) for i, (label, words) in enumerate(cases) if label not in found[i].labels.split(",")] == []


def test_short_forms_and_headers_of_licenses(spark):
    texts = {"GPLv3": "gpl-3.0", "Apache 2.0": "apache-2.0", "code is LGPLv2.1+": "lgpl-2.1", "released under the MPL 2.0": "mpl-2.0",
             "You may not use this file except in compliance\n# with the License.": "apache-2.0", "an apache helicopter": ""}
    found = by_id(license_scan.digest(license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))))
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())


MARKER = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
PAGES = ["<p>one</p>", "<p>one</p>", None, "", MARKER * 50, "ü" * 50_000, "x" * 100_000 + MARKER, "x" * 8190 + "WARC/1.1\r\n", "<p>one</p>"]


def test_page_archive(spark, scratch, monkeypatch):
    rows = [(i, f"http://a.example/{i} \r\n", p, "clash") for i, p in enumerate(PAGES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, first string").repartition(3)
    warc_segments.write(pages, f"{scratch}/warc", "2000-01-01T00:00:00Z", segment_bytes=3000, compression="none")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # so that files are split
    try:
        found = by_id(warc_segments.read(spark, f"{scratch}/warc"), "page_id")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {i: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for i, r in found.items()} == expected.archive(dict(enumerate(PAGES)))
    assert all(r.whole for r in found.values())
    assert all(bytes(r.payload).decode() == (PAGES[i] or "") for i, r in found.items() if r.record_type == "response")


def test_missing_segments_are_reported(spark, scratch):
    warc_segments.write(spark.createDataFrame([(1, None, "y" * 9000), (None, None, "z"), (1, None, "y" * 9000)], "page_id long, url string, html string"),
                        f"{scratch}/warc-all", "2000-01-01T00:00:00Z", segment_bytes=3000)
    assert {(r.page_id, r.whole) for r in warc_segments.read(spark, f"{scratch}/warc-all").collect()} == {(1, True), (None, True)}
    lines = spark.read.option("lineSep", warc_segments.END + "WARC/1.1\r\n").text(f"{scratch}/warc-all")
    rest = lines.where("NOT value LIKE '%WARC-Segment-Number: 2%'").selectExpr("regexp_replace(value, '^(?!WARC)', '')  AS value")
    rest.selectExpr("CASE WHEN value LIKE 'WARC/1.1%' THEN value ELSE concat('WARC/1.1\r\n', value) END AS value").write.option(
        "lineSep", warc_segments.END).text(f"{scratch}/warc-lost")
    assert {(r.page_id, r.whole) for r in warc_segments.read(spark, f"{scratch}/warc-lost").collect()} == {(1, False), (None, True)}


def test_site_lines(spark):
    menu, rows = "Home  |  News", []
    for i in range(40):
        host = "hot.example" if i < 30 else "other.example"
        lines = [menu if i % 2 == 0 or i >= 30 else "no menu", f"text {i}", "", f"text {i}", "rare" if i < 3 else f"more {i}"]
        rows.append((i, f"https://me@{host.upper()}:80/p{i}", "\n".join(lines), "clash"))
    rows += [(40, None, menu, "clash"), (41, "no url", None, "clash"), (None, "", "", "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, text string, host string")
    found = by_id(site_lines.drop_site_boilerplate(pages), "page_id")
    counts, totals = Counter(), Counter()
    host = {i: "hot.example" if i is not None and i < 30 else "other.example" if i is not None and i < 40 else "" for i, *_ in rows}
    for i, _, text, _ in rows:
        totals[host[i]] += 1
        counts.update((host[i], line) for line in {" ".join(x.split()) for x in (text or "").split("\n")} if line)
    for i, _, text, _ in rows:
        kept = [x for x in (text or "").split("\n") if not x.strip() or counts[host[i], " ".join(x.split())] < 3
                or counts[host[i], " ".join(x.split())] <= 0.3 * totals[host[i]]]
        assert found[i].text == "\n".join(kept) and found[i].host == host[i]
    assert site_lines.drop_site_boilerplate(pages.limit(0)).count() == 0


def test_benchmark_leaks(spark, docs, nothing, unnamed, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_ITEMS", 5)
    items = [prose(int(n)) + ". " + prose(6) for n in RNG.integers(10, 80, 12)] + [None, "too short", ""]
    reworded = items[3].split()
    reworded[2::9] = ["changed"] * len(reworded[2::9])
    leaks = {1000: (0, items[0]), 1001: (1, f"{prose(90)} {items[1].upper()}"), 1002: (2, f"{LONG} {items[2]} {prose(70)}"), 1003: (3, f"{prose(55)} {' '.join(reworded)} {prose(44)}")}
    extra = spark.createDataFrame([(i, t, *DOCS[0][2:]) for i, (_, t) in leaks.items()], SCHEMA)
    half = spark.createDataFrame([(2000, " ".join(items[5].split()[: len(items[5].split()) // 2]), *DOCS[0][2:])], SCHEMA)
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (None, prose(20))], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs.union(extra).union(half), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, k) for i, (k, _) in leaks.items()}
    assert benchmark_leaks.find_leaks(nothing, benchmark).count() == 0
    assert benchmark_leaks.find_leaks(unnamed, benchmark.limit(0)).count() == 0


def test_leaks_among_many_items_equal_brute_force(spark):
    """More items than the latent space has dimensions, copied or reworded as far as the limit allows."""
    rng = np.random.default_rng(8)
    words = np.array([f"w{i}" for i in range(6000)])
    usual = 1 / np.arange(5, 6005)
    items = [rng.choice(words, int(n), p=usual / usual.sum()).tolist() for n in rng.integers(15, 60, 1200)]
    texts = []
    for i, item in enumerate(items[::8]):
        copy = list(item)
        for at in rng.permutation(len(item))[: [0, len(item) // 5, len(item) // 5 + 1][i % 3]]:
            copy[at] = f"new{at}"
        texts.append([*(f"other{k}" for k in range(len(item) // 8)), *copy, *rng.choice(words[:50], len(item) // 8)])
    want = {(d, k) for d, text in enumerate(texts) for k, item in enumerate(items)
            if len(set(item) & set(text)) > 4 and benchmark_leaks.common_words(item, text) >= 0.8 * len(item)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs, benchmark).collect()
    assert len(want) >= 100 and {(r.doc_id, r.item_id) for r in found} == want


def test_items_reworded_up_to_the_limit_are_found(spark):
    """Also when common words that no item has stand in and around them."""
    rng = np.random.default_rng(9)
    items = [[f"w{k}" for k in rng.integers(0, 900, 35)] for _ in range(60)]
    rows = []
    for i, item in enumerate(items):
        copy = list(item)
        for at in rng.permutation(35)[: 7 + i % 2]:
            copy[at] = "usual"
        rows.append((i, " ".join(["common"] * (i % 12) + copy + ["frequent"] * 40)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in found} == {(i, i, 0.8) for i in range(0, 60, 2)}


def test_short_items_are_found_word_for_word(spark):
    items = ["Who wrote Emma?", "What is the boiling point of water?", "Why?", "--"]
    texts = ["He asked: who wrote\nEMMA", "who ever wrote emma", "so what is the boiling point of water", "what is the point of boiling water", "why", "who wrote", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.similarity, r.first_word) for r in found} == {(0, 0, 1.0, 2), (2, 1, 1.0, 1), (4, 2, 1.0, 0)}


def test_common_subsequence_length():
    for _ in range(50):
        a, b = (RNG.integers(0, 6, int(RNG.integers(0, 30))).tolist() for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert benchmark_leaks.common_words(a, b) == table[-1, -1]


def test_quality_on_held_out_documents(spark, nothing, unnamed):
    good = [prose(int(n)) for n in RNG.integers(50, 400, 150)]
    bad = [" ".join(w.upper() + "!!" for w in prose(60).split()) if i % 2 else prose(200) + " " + "spam " * 90 for i in range(80)]
    rows = [(i, t, *DOCS[0][2:]) for i, t in enumerate([*good, *bad, None, ""])]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(230) if i % 3] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = by_id(passage_quality.score(docs, passage_quality.fit(docs, labels), ["doc_id", "size"]))
    assert np.mean([(scored[i].quality_score >= 0.5) == (i < 150) for i in range(0, 230, 3)]) > 0.95
    assert all(0 <= r.quality_score <= 1 for r in scored.values()) and len(scored) == len(rows)
    untaught = passage_quality.fit(nothing, labels)
    assert {r.quality_score for r in passage_quality.score(unnamed, untaught, ["doc_id"]).collect()} == {0.5}


def test_attention_gradients():
    bags = [RNG.normal(size=(n, passage_quality.FEATURES)) for n in (1, 4, 2)]
    labels = np.array([1.0, 0.0, 1.0])
    model = passage_quality.train(bags, labels, steps=3)
    features, starts = np.concatenate(bags), np.array([0, 1, 5])

    def loss() -> float:
        p = model.attend(features, starts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(features, starts, labels).items():
        weight = model.weights[name].reshape(-1)
        for at in RNG.integers(0, len(weight), 3):
            kept = weight[at]
            weight[at] = kept + 1e-5
            above = loss()
            weight[at] = kept - 1e-5
            slope = (above - loss()) / 2e-5
            weight[at] = kept
            assert slope == pytest.approx(gradient.reshape(-1)[at], abs=1e-6)


def test_vector_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "TILE_ROWS", 40)
    rows, at = [], RNG.normal(size=(30, 16))
    for i, centre in enumerate([*at, *np.repeat(at[:2], 70, axis=0)]):
        rows.append((i, (centre + 0.07 * RNG.normal(size=16)).tolist(), i % 2 if i < 30 else 0))
    same = rows[0][1]
    odd = [same, same, [2 * x for x in same], None, [0.0] * 16, [None] + same[1:], [float("nan")] + same[1:], [float("inf")] + same[1:], same[:8], [1.0], []]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, same, None), (2001, same, 1)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, block int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups.near_duplicates(table).collect()}
    assert found == expected.vector_groups(rows)
    assert sum(n for n, _ in found.values()) > 1000
    assert vector_groups.near_duplicates(table.limit(0)).count() == 0


def test_vectors_reach_few_tasks(spark, monkeypatch):
    """A vector goes to one task per tile of its label, not to one per tile, block and strip."""
    def count_visits(cosine):
        return lambda rows: rows[["id"]].assign(links=1, root=rows["id"])

    monkeypatch.setattr(vector_groups, "TILE_ROWS", 100)
    monkeypatch.setattr(vector_groups, "_link", count_visits)
    table = spark.range(400).selectExpr("id AS vec_id", "transform(sequence(1, 16), i -> sin(id * i + i)) AS embedding", "0 AS label")
    visits = {r.n_links for r in vector_groups.near_duplicates(table).collect()}
    assert visits == {4}


def test_jobs_cover_the_odd_tables(spark, odd):
    for job, name in [(jobs.source_mixture, "documents"), (jobs.token_archive, "documents"), (jobs.language_model_scores, "documents"),
                      (jobs.license_statements, "documents"), (jobs.document_quality, "documents"), (jobs.simhash_duplicates, "documents"),
                      (jobs.site_boilerplate, "pages"), (jobs.embedding_duplicates, "embeddings")]:
        if os.path.exists(f"{odd}/{name}.parquet"):
            assert job(spark, odd).count() == jobs.table(spark, odd, name).count()
