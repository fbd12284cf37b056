"""kestrel: Spark jobs that turn versioned catalogue tables and claim event logs into
ready-to-serve documents.

Layout:

- ``sources``   readers and writers: Parquet tables, key sets, the partitioned lake,
                delimited exports and their audit, JDBC, key-value publishing.
- ``functions`` column expressions (flags, dates, labels, money text, key templates).
- ``operators`` reusable DataFrame operators (latest version, nesting, skew-safe
                numbering, "no later event" tests, validity windows).
- ``plans``     the jobs: plan catalogue documents, change propagation, claim scope,
                lifecycle milestones, checklists, timelines and key-value projections.
- ``streaming`` Structured Streaming versions of lake ingestion and milestone upkeep.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
