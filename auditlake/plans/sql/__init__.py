"""Expected results of jobs written as DuckDB SQL over the input tables.

Each ``<job>.sql`` file states, independently of the Spark code, what the job
of that name returns; the tables are views named after the input tables
(``audit_log``, ``change_records``, ...). Tests compare each job with its SQL.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def load_all() -> dict[str, str]:
    return {
        f[:-4]: load(f[:-4]) for f in sorted(os.listdir(_HERE)) if f.endswith(".sql")
    }
