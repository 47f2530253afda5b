"""DuckDB SQL that states the exact result of a job, kept as one .sql file per job.

Each file in the ``sql`` folder beside this module is named after the job it
describes and reads the tables as views named like the tables
(``birth_fact``, ``birth_staging``, ...). Tests run both and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL for every job whose result SQL can state exactly."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
