"""Column expressions shared by the jobs. All are native Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case Portuguese month names, January to December, used in timeline labels.
MONTH_NAMES_PT = ["JANEIRO", "FEVEREIRO", "MARÇO", "ABRIL", "MAIO", "JUNHO",
                  "JULHO", "AGOSTO", "SETEMBRO", "OUTUBRO", "NOVEMBRO", "DEZEMBRO"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_default(col: Column | str, value) -> Column:
    """``nvl``: the column, or ``value`` where it is null."""
    return F.coalesce(_c(col), F.lit(value))


def flag_to_bool(col: Column | str, ignore_case: bool = False) -> Column:
    """Source flags: ``'S'`` is true, anything else (``'N'``, padding, null) is false.
    With ``ignore_case`` a lower-case ``'s'`` is true as well."""
    c = _c(col)
    if ignore_case:
        c = F.upper(c)
    return F.coalesce(c == F.lit("S"), F.lit(False))


def is_blank(col: Column | str) -> Column:
    """True when the value is null, empty or white space only."""
    return ~F.coalesce(_c(col), F.lit("")).rlike(r"\S")


def day_of(col: Column | str) -> Column:
    """Calendar day of a timestamp (its date part)."""
    return F.to_date(_c(col))


def date_parts(col: Column | str) -> tuple[Column, Column, Column]:
    """Day of month, month and year as integers."""
    c = _c(col)
    return F.dayofmonth(c), F.month(c), F.year(c)


def month_label(col: Column | str, names: Sequence[str] = MONTH_NAMES_PT) -> Column:
    """``MONTH/yyyy`` with a localised upper-case month name, e.g. ``MARÇO/2021``."""
    c = _c(col)
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.month(c))
    return F.concat(name, F.lit("/"), F.lpad(F.year(c).cast("string"), 4, "0"))


def month_sort_key(label: Column | str, names: Sequence[str] = MONTH_NAMES_PT) -> Column:
    """Inverse of :func:`month_label`: ``yyyymm`` as an integer (null for a blank label)."""
    c = _c(label)
    parts = F.split(c, "/")
    month = F.array_position(F.array(*[F.lit(n) for n in names]), F.element_at(parts, 1))
    year = F.element_at(parts, 2).try_cast("int")
    return F.when(month > 0, year * 100 + month)


def money_text(col: Column | str, symbol: str = "R$") -> Column:
    """Amount with exactly two decimals, comma as decimal mark, no grouping: ``R$1234,50``."""
    as_text = _c(col).cast("decimal(38,2)").cast("string")
    return F.concat(F.lit(symbol), F.translate(as_text, ".", ","))


def classify_keywords(col: Column | str, rules: Sequence[tuple[str, object]], default) -> Column:
    """First rule whose keyword occurs in the lower-cased text gives the value; a null text
    is read as empty. Accents are not folded."""
    text = F.lower(F.coalesce(_c(col), F.lit("")))
    expr = None
    for keyword, value in rules:
        cond = F.instr(text, keyword.lower()) > 0
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def offset_id(col: Column | str, base: int) -> Column:
    """Shift an id into another id range; a null id gives 0."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(0)).otherwise(c + F.lit(base))


def key_template(*parts: Column | str) -> Column:
    """Concatenate literal text and columns into a key: strings are literals unless
    wrapped in ``F.col``."""
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.concat(*cols)


def text_value(col: Column | str, data_type: str) -> Column:
    """String form of a value for key-value hashes: integers in plain decimal, timestamps
    as ``yyyy-MM-dd HH:mm:ss`` (fraction dropped), dates as ``yyyy-MM-dd``, text as is."""
    c = _c(col)
    if data_type.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if data_type == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def parse_date_text(col: Column | str, pattern: str = "dd.MM.yyyy") -> Column:
    """Timestamp from text in ``pattern`` (for example ``dd.MM.yyyy`` or
    ``yyyy-MM-dd HH:mm:ss[.SSS]``); text that does not match gives null."""
    return F.try_to_timestamp(_c(col), F.lit(pattern)).cast("timestamp_ntz")


def format_date_text(col: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text of a date or timestamp in ``pattern``."""
    return F.date_format(_c(col), pattern)
