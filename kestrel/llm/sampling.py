"""Bounded, repeatable samples of labelled rows to fit a model on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(labelled: DataFrame, label: str, key: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each label, chosen by a hash of ``key``; all rows of
    a label that has fewer. Only the counts per label, one row each, reach the driver."""
    rows = labelled.filter(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    # A little above the target, so that a label seldom falls short of it by chance.
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, 1.1 * rows_per_label / r[1]))])
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) / F.lit(1_000_000)
    return rows.filter(place < share[F.col(label)])
