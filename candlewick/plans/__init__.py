"""Named jobs: each reads the tables it needs from a folder and returns a DataFrame.

Some jobs have a reference statement in standard SQL next to them
(``<name>.sql``), run by the test suite in an embedded engine over the same
tables to check the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
