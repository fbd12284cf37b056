"""The jobs' building blocks: catalogue documents, change propagation, claim scope,
lifecycle milestones, checklists, timelines and key-value projections.

``sql/`` holds, for queries whose result can be stated in plain SQL, a reference
statement over the source tables (one file per query, named after it). Tests run it
on an embedded engine and compare it with the Spark job.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None when it has none. ``{other}`` in a
    statement stands for the statement of another query."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return None
    return re.sub(r"\{(\w+)\}", lambda other: reference_sql(other[1]), path.read_text(encoding="utf-8"))


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
