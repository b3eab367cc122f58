"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the result of the job of the same name over
the tables, registered as views under their table names.  Evaluation times
that the jobs derive from the data (the end of the latest event day) are
derived the same way here, in epoch microseconds so that no session time
zone is involved.  The test suite runs each statement in DuckDB and compares
it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
