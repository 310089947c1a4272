"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``sql/<name>.sql`` file computes one model or query from the raw tables,
registered as views under their own names (``web_events``,
``intraday_events``, ``launch_calendar``). A first-line ``-- uses:`` comment
names what it builds on; ``reference_sql`` inlines other files as CTEs, and
``given_tables`` lists the names without a file, which the caller provides as tables.
The tests run these with DuckDB and compare the Spark results against them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    for line in _text(name).splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line.removeprefix("-- uses:").split(",") if u.strip()]
    return []


def _has_file(name: str) -> bool:
    return (SQL_DIR / f"{name}.sql").exists()


def given_tables(name: str) -> set[str]:
    """Tables other than the raw ones that must exist before ``name`` can run."""
    return set().union(*(given_tables(u) if _has_file(u) else {u} for u in _uses(name)))


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        if dep not in seen and _has_file(dep):
            _order(dep, seen)
            seen.append(dep)


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """Standalone SQL for ``name`` with its dependencies inlined as CTEs."""
    deps: list[str] = []
    _order(name, deps)
    body = _text(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"
