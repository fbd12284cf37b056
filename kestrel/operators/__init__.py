"""Reusable DataFrame operators: latest versions, nesting, skew-safe numbering and
ordered scans, rule joins and incremental refresh."""
