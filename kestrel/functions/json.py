"""Stored JSON documents: parse, set fields, append to nested arrays, serialise."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_encode(col: Column, keep_nulls: bool = True) -> Column:
    """Serialise a struct; null fields are written as null unless ``keep_nulls`` is off."""
    return F.to_json(col, {"ignoreNullFields": "false" if keep_nulls else "true"})


def json_patch(text: Column, schema: T.StructType, edits: Callable[[Column], Column]) -> Column:
    """Parse ``text`` with ``schema``, apply ``edits`` (struct column -> struct column,
    e.g. ``withField`` and ``array_append``) and serialise it again. Ids stored as text
    are best declared as strings, since a quoted number does not parse as a long."""
    return json_encode(edits(F.from_json(text, schema)))


def append_to(struct: Column, path: str, element: Column) -> Column:
    """``struct`` with ``element`` appended to the array at ``path`` (dotted fields)."""
    return _append_nested(struct, path.split("."), element)


def _append_nested(struct: Column, parts: list[str], element: Column) -> Column:
    head = parts[0]
    if len(parts) == 1:
        return struct.withField(head, F.array_append(struct.getField(head), element))
    return struct.withField(head, _append_nested(struct.getField(head), parts[1:], element))
