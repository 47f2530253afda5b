"""Overlapping license findings against a plain version of the rules; the texts are made up for the test."""

from __future__ import annotations

import random
import re
import time

from natalstar.llm import license_rules, license_scan

PIECES = ["cc by", "cc by nc", "cc by nc sa 4.0", "licensed under the", "Apache License, Version 2.0", "GNU General Public License version 3",
          "general public license", "all rights reserved", "SPDX-License-Identifier: MIT", "MIT license", "lesser", "released under GPLv2 or later",
          "word", "to the extent possible under law", "waived all copyright", "bsd 3-clause license"]


def plain_findings(text: str) -> list[tuple]:
    """Every match of every rule, without those that another one holds."""
    normal = " " + re.sub(r"[^a-z0-9\x80-\U0010ffff]+", " ", text.lower()).strip() + " "
    spans = []
    for priority, label, keyword, pattern in license_rules.rules():
        for match in re.finditer(f"(?<= )({pattern})(?= )", normal) if f" {keyword}" in normal else ():
            start = normal[: match.start()].count(" ") - 1
            spans.append((start, start + match[0].count(" "), priority, label))
    return sorted(s for s in spans if not any(
        h[0] <= s[0] and h[1] >= s[1] and (h[2] > s[2] or h[2] == s[2] and h[1] - h[0] > s[1] - s[0]) for h in spans))


def test_suppression_equals_plain_version(spark):
    pick = random.Random(4)
    texts = [" ".join(pick.choices(PIECES, k=pick.randint(1, 60))) for _ in range(150)]
    rows = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert sorted(map(tuple, row.findings)) == plain_findings(texts[row.doc_id])


def test_time_follows_the_length_of_a_text(spark):
    text = "cc by nc cc by " * 70_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    row = license_scan.digest(license_scan.scan(docs)).first()
    assert (row.n_base, row.labels) == (140_000, "cc-by,cc-by-nc") and time.monotonic() - start < 60
