"""Reference SQL for the jobs that have it, used to verify their results against DuckDB.

A job's SQL is stored next to its code as ``<job>.sql``. It reads the input tables by name and
assumes a UTC session time zone. It favours obvious correctness over scalability. A line
``-- include: <name>`` inlines another SQL file containing common table expressions.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Load a job's SQL with all includes expanded."""
    path = next(Path(__file__).parent.glob(f"**/{name}.sql"), None)
    if path is None:
        raise KeyError(f"there is no SQL for {name}")
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql(match[1]).rstrip(), path.read_text(encoding="utf-8")
    )
