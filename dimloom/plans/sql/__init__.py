"""Independent DuckDB SQL for the jobs, used to test them.

Each ``<job>.sql`` states in plain SQL what the job of the same name returns,
over views named like the landing tables.  The fact-based statements share
the ``_fact.sql`` prelude, which is inlined where ``{fact}`` appears.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def load(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    if "{fact}" in text:
        text = text.replace("{fact}", (_DIR / "_fact.sql").read_text().strip())
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}
