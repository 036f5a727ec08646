"""Reference SQL for jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is plain DuckDB-dialect SQL over the stored tables
registered as views under their table names.  The test suite runs it and
compares the result with the Spark job of the same name.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
