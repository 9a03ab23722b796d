"""DuckDB statements stating what each query returns, written in the plain literal form.

One ``<query>.sql`` file per query.  They read the input tables registered as
views under their own names, with the session time zone set to UTC, and
serve as an independent statement of each job's result (for example the
prompt match is written as a plain band join and ``row_number``).
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
