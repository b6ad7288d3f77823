"""Small helpers for tests that inspect result rows."""

from __future__ import annotations


def rows_of(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]
