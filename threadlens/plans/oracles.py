"""Reference SQL for the reports, as DuckDB queries over the input tables.

Each ``sql/<query>.sql`` states what a report returns in plain SQL over
views named like the tables (``comment_feed``, ``stop_words``, ...). They
are an independent statement of the rules for testing; the reports do not
use them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
