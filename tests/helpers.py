"""Comparison of Spark results with DuckDB reference SQL and with expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from marketlens.operators import lift, regression
from marketlens.plans.reference_sql import given_tables, reference_sql
from tests.plain_models import PLAIN_MODELS

TABLES = ["web_events", "intraday_events", "launch_calendar"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sf_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    """Expected columns and rows of a model, from its reference SQL or its plain Python form."""
    con = duck(sf_dir)
    if name in PLAIN_MODELS:
        table = PLAIN_MODELS[name](con)
        return table.column_names, [tuple(r.values()) for r in table.to_pylist()]
    for given in given_tables(name):
        con.register(given, PLAIN_MODELS[given](con))
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def same_rows(actual, expected, rel=1e-9, abs_tol=1e-6, ordered=False) -> None:
    """Assert two row lists are equal as multisets (or sequences), floats within tolerance."""
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i} width"
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), f"row {i}: {ra} != {re_}"
            else:
                assert x == y, f"row {i}: {ra} != {re_}"


def assert_matches_sql(df, sf_dir: str, name: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(sf_dir, name)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    same_rows([tuple(r) for r in df.collect()], expected, ordered=ordered)


def lift_per_launch(clean, calendar_rows) -> dict:
    """One lift regression per calendar row, keyed by (launch_id, term); an
    unidentified or invalid launch gives one all-NULL row keyed by None."""
    out = {}
    for launch_id, field, value, launch, outcome, period in calendar_rows:
        try:
            panel = lift.did_panel(clean, field, value, launch, outcome, period)
            for r in lift.did_regression_rows(panel, outcome):
                out[(launch_id, r[0])] = r[1:]
        except (regression.DesignError, ValueError):
            out[(launch_id, None)] = (None,) * 6
    return out
