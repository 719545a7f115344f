"""Compare a Spark DataFrame with independent DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.8g}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _pool_positions(rows: list[tuple], at: int, tied: list[int]) -> list[tuple]:
    """Let rows that tie on the ``tied`` columns share their positions.

    Positions among rows equal in every ordering column are interchangeable,
    so each group's positions are reassigned in ascending order of the row.
    """
    groups: dict = {}
    for r in rows:
        groups.setdefault(_key(tuple(r[i] for i in tied)), []).append(r)
    out = []
    for members in groups.values():
        positions = sorted(r[at] for r in members)
        members = sorted(members, key=lambda r: _key(r[:at] + r[at + 1:]))
        for r, p in zip(members, positions):
            out.append(r[:at] + (p,) + r[at + 1:])
    return out


def assert_same_rows(
    df, folder: str, sql: str, ordered: bool = False, position: str | None = None, tied_on: list[str] | None = None
) -> None:
    """Same columns (names and order) and the same multiset of rows.

    ``position`` names a column whose values may be swapped between rows that
    agree on the ``tied_on`` columns (default: every other column).
    """
    names, expected = duck_rows(folder, sql)
    assert df.columns == names, (df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if position is not None:
        at = names.index(position)
        tied = [names.index(c) for c in tied_on] if tied_on else [i for i in range(len(names)) if i != at]
        got, want = _pool_positions(got, at, tied), _pool_positions(want, at, tied)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
