"""A plain-Python, one-file-at-a-time loader used as the exact expectation in tests.

It walks the files in order and keeps the star in Python sets, which is only
workable for the small tables tests use; the library computes the same
verdicts with Spark jobs.
"""

from __future__ import annotations

import math

WIDTHS = {
    "state": 30,
    "state_abbreviation": 10,
    "gender": 1,
    "mother_education_level": 100,
    "education_level_code": 10,
}


def _rtrim(s):
    return None if s is None else s.rstrip(" ")


def _bad_number(x):
    return x is not None and (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))


def sequential_load(staged_rows, state_dim, education_dim, facts, order=("received_at",
                                                                          "source_file"),
                    years=None, members=None):
    """Verdict per file: {source_file: accepted}.

    When ``members`` is a list, the members accepted files add are appended to it as
    (kind, key, name, first_file); ``years`` are the stored years.

    ``staged_rows`` are dicts with the staging columns; the dimensions are lists
    of (key, name) pairs and ``facts`` a list of (state_id, education_id, year,
    gender) grains.
    """
    lines = {}
    for r in staged_rows:
        lines[(r["source_file"], r["line_no"])] = r
    files: dict[str, list] = {}
    for r in lines.values():
        files.setdefault(r["source_file"], []).append(r)

    def file_key(f):
        r = files[f][0]
        return tuple(r[c] for c in order)

    names = {
        "s": {},
        "e": {},
    }
    for kind, dim in (("s", state_dim), ("e", education_dim)):
        for key, name in dim:
            if name is None:
                continue
            n = _rtrim(name)
            if n not in names[kind] or key < names[kind][n]:
                names[kind][n] = key
    keys = {"s": {k for k, _ in state_dim}, "e": {k for k, _ in education_dim}}
    grains = set(facts)
    verdicts = {}
    for f in sorted(files, key=file_key):
        rows = sorted(files[f], key=lambda r: r["line_no"])
        ok = True
        for r in rows:
            if any(r[c] is None for c in ("state", "year", "gender", "mother_education_level")):
                ok = False
            for c, w in WIDTHS.items():
                if r[c] is not None and len(_rtrim(r[c])) > w:
                    ok = False
            if _bad_number(r["mother_average_age"]) or _bad_number(r["average_birth_weight"]):
                ok = False
        if not ok:
            verdicts[f] = False
            continue
        resolved = {"s": {}, "e": {}}
        fresh = {"s": {}, "e": {}}
        for kind, ncol, ccol in (("s", "state", "state_abbreviation"),
                                 ("e", "mother_education_level", "education_level_code")):
            claimed = set()
            for r in rows:
                n = _rtrim(r[ncol])
                if n in resolved[kind]:
                    continue
                if n in names[kind]:
                    resolved[kind][n] = names[kind][n]
                    continue
                code = _rtrim(r[ccol])
                if code is None or code in keys[kind] or code in claimed:
                    ok = False
                claimed.add(code)
                resolved[kind][n] = code
                fresh[kind][n] = code
        if not ok:
            verdicts[f] = False
            continue
        mine = set()
        for r in rows:
            g = (resolved["s"][_rtrim(r["state"])], resolved["e"][_rtrim(r["mother_education_level"])],
                 r["year"], r["gender"])
            if g in mine or g in grains:
                ok = False
            mine.add(g)
        verdicts[f] = ok
        if ok:
            for kind in ("s", "e"):
                for n, code in fresh[kind].items():
                    names[kind][n] = code
                    keys[kind].add(code)
                    if members is not None:
                        members.append(("state" if kind == "s" else "education", code, n, f))
            grains |= mine
            if members is not None and years is not None:
                for r in rows:
                    if r["year"] not in years:
                        years.add(r["year"])
                        members.append(("year", str(r["year"]), None, f))
    return verdicts
