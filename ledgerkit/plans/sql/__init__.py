"""DuckDB-compatible SQL stating what several jobs return, used as their test oracles.

Each file reads the input tables under their own names and returns the rows
the job of the same name must return.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
