"""Change propagation: from rows exported in a window (or from per-table changed-key
files) up the catalogue's foreign-key links to the root entities whose documents must
be rebuilt.

Every hop is a semi join of the parent table (all of its versions) against the distinct
values the child passes on. A changed row first selects every version of its own key,
so a child that moved between parents refreshes both the old and the new parent. A
chain ends where no parent row exists.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.plans.scope import ts_literal


@dataclass(frozen=True)
class Link:
    """``child.child_col`` references ``parent.parent_col`` (one hop toward the root)."""
    child: str
    child_col: str
    parent: str
    parent_col: str


@dataclass(frozen=True)
class Manifest:
    """Tables (name -> primary key), links toward the root, and the root key column."""
    tables: dict[str, tuple[str, ...]]
    links: tuple[Link, ...]
    root_key: str
    version_col: str = "data_exportacao"

    def walk_order(self) -> list[str]:
        """Tables from the leaves to the root (children before parents); rejects cycles."""
        names = list(self.tables)
        done: list[str] = []
        visiting: set[str] = set()

        def visit(n: str) -> None:
            if n in done:
                return
            if n in visiting:
                raise ValueError(f"link cycle through {n}")
            visiting.add(n)
            for child in [lk.child for lk in self.links if lk.parent == n]:
                visit(child)
            visiting.discard(n)
            done.append(n)

        for n in names:
            visit(n)
        return done


# The assistance catalogue: answer -> question -> service -> plan_service -> (plan).
CATALOGUE = Manifest(
    tables={
        "plan": ("plano_assistencia_id", "dt_inicio_vigencia"),
        "plan_service": ("plano_assistencia_id", "servico_id", "dt_inicio_vigencia"),
        "service": ("servico_id",),
        "question": ("pergunta_id",),
        "answer": ("resposta_id",),
    },
    links=(
        Link("answer", "pergunta_id", "question", "pergunta_id"),
        Link("question", "servico_id", "service", "servico_id"),
        Link("service", "servico_id", "plan_service", "servico_id"),
    ),
    root_key="plano_assistencia_id",
)
#: All that plan documents are made of: the catalogue and the items its services exclude.
PLAN_DOCUMENTS = Manifest(tables={**CATALOGUE.tables, "plan_exclusion": ("item_id",)}, links=CATALOGUE.links,
                          root_key=CATALOGUE.root_key)


def change_window(df: DataFrame, lo, hi, column: str = "data_exportacao") -> DataFrame:
    """Rows exported in ``(lo, hi]``; either bound may be None (open). The range filter
    reaches the Parquet scan."""
    c = F.col(column)
    cond: Column = F.lit(True)
    if hi is not None:
        cond = c <= ts_literal(hi)
    if lo is not None:
        cond = (c > ts_literal(lo)) & cond
    return df.filter(cond)


def _semi(df: DataFrame, values: DataFrame, cols: list[str]) -> DataFrame:
    return df.join(values, on=cols, how="left_semi")


def propagate(manifest: Manifest, tables: dict[str, DataFrame],
              seeds: dict[str, DataFrame]) -> DataFrame:
    """Root keys reached from ``seeds``: for each table a frame of key values (its column
    names say which columns of the table they match). Tables without a seed and without
    an incoming hop contribute nothing."""
    passed: dict[str, list[DataFrame]] = {}
    roots: list[DataFrame] = []
    for name in manifest.walk_order():
        table = tables[name]
        selected: list[DataFrame] = []
        if name in seeds:
            selected.append(_semi(table, seeds[name], list(seeds[name].columns)))
        for values in passed.get(name, []):
            selected.append(_semi(table, values, list(values.columns)))
        if not selected:
            continue
        rows = reduce(DataFrame.unionByName, selected)
        if manifest.root_key in table.columns:
            roots.append(rows.select(manifest.root_key))
        for link in [lk for lk in manifest.links if lk.child == name]:
            values = (rows.select(F.col(link.child_col).alias(link.parent_col))
                          .where(F.col(link.parent_col).isNotNull()).distinct())
            passed.setdefault(link.parent, []).append(values)
    if not roots:
        raise ValueError("no table holds the root key")
    return reduce(DataFrame.unionByName, roots).distinct()


def changed_roots(manifest: Manifest, tables: dict[str, DataFrame], lo, hi) -> DataFrame:
    """Root keys to rebuild because some row at any depth was exported in ``(lo, hi]``.
    Each changed row seeds every version of its own primary key."""
    seeds = {}
    for name, pk in manifest.tables.items():
        changed = change_window(tables[name], lo, hi, manifest.version_col)
        seeds[name] = changed.select(*pk).distinct()
    return propagate(manifest, tables, seeds)


def changed_key_files(manifest: Manifest, tables: dict[str, DataFrame], lo, hi) -> dict[str, DataFrame]:
    """Per-table changed keys: distinct first primary-key column of rows exported in the
    window (the shape an upstream extractor drops for each table)."""
    out = {}
    for name, pk in manifest.tables.items():
        out[name] = change_window(tables[name], lo, hi, manifest.version_col).select(pk[0]).distinct()
    return out


def roots_from_key_files(manifest: Manifest, tables: dict[str, DataFrame],
                         key_sets: dict[str, DataFrame]) -> DataFrame:
    """Root keys reached from per-table key sets (each a one-column frame named after the
    table's first primary-key column). Tables whose key set is empty are skipped by
    construction: an empty seed selects nothing."""
    return propagate(manifest, tables, key_sets)
