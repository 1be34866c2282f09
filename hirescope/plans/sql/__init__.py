"""Reference SQL for queries whose result SQL can state, one ``<query>.sql`` file each.

The statements run on DuckDB over the same tables, registered as views under
their table names, and serve as an independent check of the Spark jobs.
``common.sql`` states the staging rules once (strict casts, latest version
per raw id, staged skills and the relations built on them) as a list of
named subqueries; each query file is a SELECT over those names.
"""

from __future__ import annotations

from importlib import resources

_COMMON = "common.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    """``{query name: complete SQL statement}``."""
    common = _read(_COMMON)
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql") and item.name != _COMMON:
            body = item.read_text(encoding="utf-8").strip().rstrip(";")
            out[item.name[: -len(".sql")]] = f"WITH {common}\nSELECT * FROM (\n{body}\n)"
    return dict(sorted(out.items()))
