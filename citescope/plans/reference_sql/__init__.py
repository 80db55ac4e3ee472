"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each file is named for the query whose result it computes and is written
against the landed tables, visible as views under their own names. The
shared common table expressions (usable responses, work items, the base
journal inferred from the link requests, the base articles and their links)
live in `_shared.sql` and are put in front of every query. The harvest date
is the default 2026-02-02.
"""

from __future__ import annotations

from importlib import resources


def _compose(shared: str, body: str) -> str:
    body = body.strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH\n{shared.strip()}{joiner}{body}"


def all_sql() -> dict[str, str]:
    files = {f.name: f for f in resources.files(__name__).iterdir() if f.name.endswith(".sql")}
    shared = "\n".join(line for line in files.pop("_shared.sql").read_text().splitlines()
                       if not line.startswith("--"))
    return {name[:-4]: _compose(shared, f.read_text()) for name, f in sorted(files.items())}
