"""Comparison helpers: DuckDB over the test tables, and multiset equality with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
TABLES = [
    "business", "review", "checkin", "reviewer", "tip", "photo", "listings", "stay_reviews",
    "review_feed", "link_pages",
]


def odd_root() -> str | None:
    odd = DATA_DIR.parent / "odd" if not (DATA_DIR / "odd").exists() else DATA_DIR / "odd"
    return str(odd) if odd.exists() else None


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return value


def _split(row):
    """(exact part, float part) of a normalised row."""
    exact = tuple("<f>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def as_multiset(rows) -> Counter:
    """Rows as a multiset, floats rounded to 6 places (for equality of whole results)."""
    return Counter(tuple(round(v, 6) + 0.0 if isinstance(v, float) else v for v in map(_norm, row)) for row in rows)


def same_rows(got, expected, rel: float = 1e-9, abs_tol: float = 1e-9) -> tuple[list, list]:
    """Rows missing from ``got`` and extra in it, matching floats within a tolerance."""
    groups: dict = {}
    for row in expected:
        exact, floats = _split(tuple(map(_norm, row)))
        groups.setdefault(exact, []).append(floats)
    extra = []
    for row in got:
        exact, floats = _split(tuple(map(_norm, row)))
        candidates = groups.get(exact, [])
        for i, cand in enumerate(candidates):
            if all(math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol) for a, b in zip(floats, cand)):
                candidates.pop(i)
                break
        else:
            extra.append(row)
    missing = [(k, v) for k, vs in groups.items() for v in vs]
    return missing, extra


def assert_same_rows(spark_df, expected_rows, columns=None):
    got = [tuple(r) for r in spark_df.collect()] if hasattr(spark_df, "collect") else list(spark_df)
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    missing, extra = same_rows(got, expected_rows)
    assert not missing and not extra, f"missing {missing[:5]} extra {extra[:5]}"
