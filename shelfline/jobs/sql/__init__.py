"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

Each ``<query>.sql`` file holds that query's own views, if any, then a
``-- select`` line and the final select over the source tables. The statements
in ``on_ledger/`` also read the ledger, as a table of that name.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def statement(query: str) -> str:
    """The full SQL statement for one query."""
    own = _text(f"{query}.sql")
    views, select = own.split("-- select", 1) if "-- select" in own else ("", own)
    return ("WITH " + views.strip() + "\n" if views.strip() else "") + select.strip()


def reference_sql() -> dict[str, str]:
    """Every query that has reference SQL, by query name."""
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
    return {n: statement(n) for n in names}


def ledger_sql() -> dict[str, str]:
    """Every report that has reference SQL over the source tables and the ledger, by query name."""
    folder = resources.files(__package__).joinpath("on_ledger")
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
