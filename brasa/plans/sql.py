"""DuckDB statements of what some jobs return, kept beside the plans as `<job>.sql` files.

Each statement reads the source tables as views under their own names; tests run it in DuckDB and
compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Job name → SQL text, for every `.sql` file in this package."""
    out = {}
    for entry in resources.files("brasa.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
