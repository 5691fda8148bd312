"""Expected-result SQL (DuckDB dialect) stating what each report returns.

Each file is named after the report it describes and runs over the landing
tables registered as views ``trx``, ``trx_late``, ``geo``, ``dialog`` and
``runs``. Trailing-month frames are written as inequality joins, so the
statements share no logic with the Spark window plans they check.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the reports that have expected-result SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The expected-result SQL of one report."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
