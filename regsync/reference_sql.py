"""Reference SQL kept beside the code it checks.

Each ``<name>.sql`` file states, in plain SQL over the input tables (OR joins
and correlated subqueries, the plain statement of each rule), what the query of
that name returns with default parameters.  Tests run it on DuckDB and
compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("operators", "plans", "sources", "streaming")


def reference_sql(name: str) -> str:
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    names = []
    for folder in _FOLDERS:
        names += [p.stem for p in sorted((_ROOT / folder).glob("*.sql"))]
    return sorted(names)
