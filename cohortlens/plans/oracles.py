"""Check SQL kept beside the report plans.

Each ``*.sql`` file in this folder states, in DuckDB SQL over the landed
tables (one view per table name), what the report of the same name returns.
The test-suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def load_oracle_sql() -> dict[str, str]:
    """Report name to check SQL, for every ``.sql`` file beside the plans."""
    folder = resources.files("cohortlens.plans") / "sql"
    if not folder.is_dir():
        return {}
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
