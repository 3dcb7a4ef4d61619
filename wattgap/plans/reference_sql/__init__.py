"""Reference SQL (DuckDB) stating what several jobs return.

Each ``<job>.sql`` file holds one query over views named as the input
tables. ``analysed_rows.sql`` defines the shared steps (valid pairs, trimmed
estimate, gap columns, default segment) as common table expressions; a job
file may add its own, starting with ``WITH``.
"""

from __future__ import annotations

from importlib import resources

COMMON = "analysed_rows"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def query_names() -> list[str]:
    files = resources.files(__package__).iterdir()
    names = [f.name[:-4] for f in files if f.name.endswith(".sql")]
    return sorted(n for n in names if n != COMMON)


def sql_for(name: str) -> str:
    """The complete query for a job, shared steps included."""
    body = _read(name)
    common = _read(COMMON)
    if body[:4].upper() == "WITH":
        return common + ",\n" + body[4:].lstrip()
    return common + "\n" + body


def reference_sql() -> dict[str, str]:
    return {name: sql_for(name) for name in query_names()}
