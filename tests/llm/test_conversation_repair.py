"""Conversation repair against a search through all edits; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from natalstar.llm.conversation_repair import BLOCK, checksums, cheapest_edits, find_faults, repair

SCHEMA = "conv_id long, turn long, role string, text string, position string, audit int, cost string"


def all_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cheapest of all edits with at most two insertions in a row, for (role, text) pairs; by plain search."""
    places = len(turns)

    @cache
    def after(i: int, roles: str, inserted: int) -> tuple | None:
        """Best (cost, audit, turns) from turn ``i`` on, with ``roles`` the initials so far, shortened."""
        found = []
        if i == places and re.fullmatch("(s?(ua)+)?", roles):
            found.append((0, "", ()))
        options = [("I", 2, r, "", i) for r in ("user", "assistant")] if inserted < 2 else []
        if i < places:
            role, text = turns[i][0] or "", turns[i][1] or ""
            options.append(("D", 3, None, text, i + 1))
            if text.strip(" \t\n\v\f\r") and (role, text) not in [(r or "", t or "") for r, t in turns[:i]]:
                cut = not re.search(r"[.!?][ \t-\r]*\Z", text)
                options += [("K", cut, role, text, i + 1), *(("R", 2 + cut, r, text, i + 1) for r in ("user", "assistant"))]
        for letter, cost, role, text, following in options:
            initials = roles if role is None else roles + (role[:1] or "?")
            if re.fullmatch("s?(ua)*u?", initials):
                short = re.sub("ua(?=ua)", "", initials)
                if rest := after(following, short, inserted + 1 if letter == "I" else 0):
                    found.append((cost + rest[0], letter + rest[1], (*(() if role is None else ((role, text),)), *rest[2])))
        return min(found, default=None)

    cost, audit, repaired = after(0, "", 0)
    return cost, audit, list(repaired)


def test_edits_equal_a_search_through_all():
    pick = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", None, "User", ""], ["Yes.", "No", "Why? ", "\n", None, "Ah!", "é"]
    for _ in range(300):
        turns = [(pick.choice(roles[:pick.choice([2, 3, 7])]), pick.choice(texts) if pick.random() < 0.5 else f"Say {i}.") for i in range(pick.randrange(9))]
        seen, steps = set(), []
        for role, text in ((r or "", t or "") for r, t in turns):
            end = text.rstrip(" \t\n\v\f\r")[-1:]
            gone = not end or (role, text) in seen
            steps.append((role[:1], gone, not gone and end not in ".!?"))
            seen.add((role, text))
        assert cheapest_edits(steps) == all_edits(turns)[:2], turns


def test_long_conversations_are_edited_like_short_ones():
    """The minimum over whole audits, kept as text for every speaker and length, on more turns than a block has."""
    pick = random.Random(6)
    steps = [(pick.choice("uuaas"), pick.random() < 0.1, pick.random() < 0.1) for _ in range(3 * BLOCK + 5)]
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    ends = {"": (0, ""), "a": (0, ""), "u": (2, "I"), "s": (4, "II")}
    for initial, gone, cut in reversed(steps):
        def at(last, ends=ends, initial=initial, gone=gone, cut=cut):
            ways = [(3 + ends[last][0], "D" + ends[last][1])]
            if not gone:
                cost, audit = ends[follows[last]]
                ways.append((2 + cut + cost, "R" + audit))
                if initial == follows[last] or (initial == "s" and not last):
                    ways.append((cut + ends[initial][0], "K" + ends[initial][1]))
            return min(ways)
        alone = {s: at(s) for s in follows}
        ends = {s: min(alone[s], (2 + alone[follows[s]][0], "I" + alone[follows[s]][1])) for s in follows}
    assert cheapest_edits(steps) == ends[""]


def test_odd_conversations(spark):
    talks = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
        2: [(None, "user", "Hi."), (3, "user", "Hi."), (7, None, "What?"), (7, "assistant", None), (8, "assistant", "Well")],
        3: [(5, None, None)],
        None: [(1, "assistant", "x" * 300_000 + "."), (2, "user", "Same."), (2, "user", "Same.")],
        5: [(i, "user" if i % 5 else "assistant", f"Turn {i}.") for i in range(200)],
    }
    rows = [(c, turn, role, text, "a", 1, "b") for c, turns in talks.items() for turn, role, text in turns]
    talk = spark.createDataFrame(rows, SCHEMA).repartition(4)
    faults = find_faults(talk)
    found = {r["conv_id"]: r for r in faults.collect()}
    repaired = repair(talk, faults)
    sums = {r["conv_id"]: r["sha256"] for r in checksums(repaired).collect()}
    texts: dict = {}
    for r in repaired.orderBy("conv_id", "position").collect():
        texts.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert set(found) == set(talks)
    for c in (1, 2, 3, None):
        cost, audit, turns = all_edits([(role, text) for _, role, text in sorted(talks[c], key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))])
        assert (found[c]["cost"], found[c]["audit"], texts.get(c, [])) == (cost, audit, turns), c
    for c, turns in texts.items():
        assert sums[c] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
        assert re.fullmatch("s?(ua)+", "".join(r[0] for r, _ in turns))
    assert 3 not in sums
    counts = {c: tuple(found[c][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")) for c in (1, 2, 3, None)}
    assert counts == {1: (0, 0, 0, 0, 0), 2: (3, 1, 1, 1, 4), 3: (0, 1, 0, 0, 0), None: (0, 0, 1, 0, 1)}


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    faults = find_faults(nothing)
    assert faults.count() == repair(nothing, faults).count() == 0
