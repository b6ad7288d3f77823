"""Declarative SQL statements of what each report computes.

Each ``<name>.sql`` file beside the job modules states one report in plain
SQL over the raw tables (written for DuckDB, the independent engine the
tests compare against). A first line ``-- needs: a, b`` names other
statements it reads as relations; :func:`statement` inlines them as common
table expressions. ``{as_of}`` stands for the run date.
"""

from __future__ import annotations

import datetime as dt
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all statements shipped with the package."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def dependencies(name: str) -> list[str]:
    first = _raw(name).lstrip().splitlines()[0]
    if not first.startswith("-- needs:"):
        return []
    return [d.strip() for d in first[len("-- needs:"):].split(",") if d.strip()]


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in dependencies(name):
        if dep not in seen:
            _ordered(dep, seen)
            seen.append(dep)
    return seen


def as_of_literal(as_of: dt.date | str | None) -> str:
    """SQL text for the run date: a date literal, or ``current_date`` when not fixed."""
    if as_of is None:
        return "current_date"
    return f"DATE '{dt.date.fromisoformat(str(as_of)).isoformat()}'"


def statement(name: str, as_of: dt.date | str | None = None, **params) -> str:
    """The full SQL text of ``name`` with its dependencies inlined."""
    deps = _ordered(name, [])
    body = _raw(name)
    if deps:
        ctes = ",\n".join(f"{d} AS (\n{_raw(d)}\n)" for d in deps)
        body = f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
    body = body.replace("{as_of}", as_of_literal(as_of))
    for key, value in params.items():
        body = body.replace("{" + key + "}", str(value))
    return body
