"""Reference SQL of the jobs, used to test them against an independent engine.

Each ``sql/<name>.sql`` file states in plain SQL what job ``name`` returns,
over views named like the archive tables. Shared definitions (the clean
states, merged cluster bodies, deduplicated energy-log entries) live in their
own files and are put in front as common table expressions when a query
names them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
# Shared definitions, in dependency order.
SHARED = ("states", "merged_bodies", "diag_entries", "states_g", "snapshot_energy")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)


def reference_sql(name: str) -> str:
    """Self-contained SQL text of job ``name``."""
    body = _read(name)
    needed: list[str] = []
    text = body
    for shared in reversed(SHARED):
        if re.search(rf"\b{shared}\b", text):
            needed.insert(0, shared)
            text = text + "\n" + _read(shared)
    needed = [s for s in SHARED if s in needed]
    if not needed:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_read(s)}\n)" for s in needed)
    if re.match(r"(?is)^\s*with\s+recursive\b", body):
        return "WITH RECURSIVE " + ctes + ",\n" + re.sub(r"(?is)^\s*with\s+recursive\b", "", body, count=1)
    if re.match(r"(?is)^\s*with\b", body):
        return "WITH " + ctes + ",\n" + re.sub(r"(?is)^\s*with\b", "", body, count=1)
    return "WITH " + ctes + "\n" + body
