"""DuckDB statements that state what some jobs return, straight from the tables.

The statements live as ``.sql`` files in the ``sql`` folder beside this module.  A file
may read the views named in ``SHARED_VIEWS`` (themselves statements of this folder);
``statement`` inlines every view it needs, directly or through another view, as common
table expressions, so the returned text runs against the base tables alone.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# Views other statements may read, each listed after the views it reads itself.
SHARED_VIEWS = [
    "scanned_lines", "request_fragments", "retrieve_requests", "archive_requests", "archived_files",
    "data_replies", "reply_ips", "accesses",
    "client_daily_downloads", "ingests", "stored_facts", "timed_downloads", "error_counts_hourly",
]


def raw(name: str) -> str:
    """Text of ``sql/{name}.sql`` without its comment lines."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _reads(text: str, view: str) -> bool:
    return re.search(rf"\b(FROM|JOIN)\s+{view}\b", text, re.IGNORECASE) is not None


def statement(name: str) -> str:
    """The statement ``name`` with every shared view it reads inlined as a leading CTE."""
    body = raw(name)
    needed: set[str] = set()
    pending = [body]
    while pending:
        text = pending.pop()
        for v in SHARED_VIEWS:
            if v != name and v not in needed and _reads(text, v):
                needed.add(v)
                pending.append(raw(v))
    views = [v for v in SHARED_VIEWS if v in needed]
    if not views:
        return body
    ctes = ",\n".join(f"{v} AS (\n{raw(v)}\n)" for v in views)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all statements that state a job's result."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in ("scanned_lines", "request_fragments", "stored_facts", "timed_downloads"))
