"""DuckDB SQL that states what each report returns, used to test the Spark jobs.

``trail.sql`` builds the trail from the raw ``trail_events`` table; every other
file is one report written against a relation named ``trail``.  Reports whose
parameters the jobs pick from the data pick them the same way here.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def trail_sql() -> str:
    """SELECT producing the trail (plus delivery columns) from ``trail_events``."""
    return _read("trail.sql")


def report_sql(name: str) -> str:
    """Full SQL of one report: the trail as a CTE, then the report over it."""
    body = _read(f"{name}.sql").strip().rstrip(";")
    return f"WITH trail AS (\n{trail_sql()}\n)\nSELECT * FROM (\n{body}\n) AS report"


def oracle_queries() -> dict[str, str]:
    """Every report that has SQL, by name."""
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                   if p.name.endswith(".sql") and p.name != "trail.sql")
    return {n: report_sql(n) for n in names}
