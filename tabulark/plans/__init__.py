"""Jobs: each reads named tables from a folder, composes operators and returns
the result DataFrame. Reference SQL (DuckDB dialect) that states what a job
returns lives beside it as ``<job>.sql``."""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` inside the plans subpackage ``package``."""
    return resources.files(f"tabulark.plans.{package}").joinpath(f"{name}.sql").read_text()


def reference_sql_names(package: str) -> list[str]:
    """Names of the reference SQL files of a plans subpackage."""
    return sorted(p.name[:-4] for p in resources.files(f"tabulark.plans.{package}").iterdir()
                  if p.name.endswith(".sql"))
