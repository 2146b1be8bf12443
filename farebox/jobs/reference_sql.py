"""Reference SQL for the jobs, used to test them against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL what one job returns, over
views named like the landed tables.  Files that read a shared view such as
``staged`` get its defining query prepended as a common table expression, so
every text returned here is self-contained.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


# Views that some reference queries read, each defined by another SQL file.
SHARED_VIEWS = {
    "staged": "staged_trips",
    "ingested": "ingest_trips",
    "trips_rep": "trips_report",
    "borough_rep": "borough_report",
    "rate_rep": "rate_code_report",
    "stats": "player_stats",
}


def _views_used(body: str, exclude: str) -> list[str]:
    return [v for v, src in SHARED_VIEWS.items() if src != exclude and re.search(rf"\b{v}\b", body)]


def reference_sql(name: str) -> str:
    """Self-contained SQL for job ``name``: shared views it reads (and the
    views those read) become common table expressions, dependencies first."""
    body = _strip_comments((SQL_DIR / f"{name}.sql").read_text()).strip()
    order: list[str] = []

    def visit(view: str) -> None:
        if view in order:
            return
        text = _strip_comments((SQL_DIR / f"{SHARED_VIEWS[view]}.sql").read_text())
        for dep in _views_used(text, SHARED_VIEWS[view]):
            visit(dep)
        order.append(view)

    for view in _views_used(body, name):
        visit(view)
    if not order:
        return body
    ctes = [
        f"{v} AS (\n{_strip_comments((SQL_DIR / f'{SHARED_VIEWS[v]}.sql').read_text()).strip()}\n)"
        for v in order
    ]
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
