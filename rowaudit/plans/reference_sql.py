"""Reference SQL for queries whose result plain SQL can state, kept as ``sql/<query>.sql``.

The SQL is written for a single-node SQL engine over the same tables and serves as an
independent statement of each query's result in tests.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
