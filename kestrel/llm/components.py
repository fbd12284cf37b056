"""Connected components of large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table


def ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the smaller node ``a`` to the larger one ``b``, without loops."""
    return edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def relabelled(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by their roots, where they have one."""
    renamed = roots.select(F.col("node").alias("_node"), F.col("component").alias("_root"))
    return (rows.join(renamed, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_root", column)).drop("_node", "_root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every node in
    ``edges`` (columns ``a``, ``b``; long). Edges from a node to itself say nothing.

    Every node points to its smallest smaller neighbour; the trees that arise shrink to their
    roots, and the edges left between roots make up the next, smaller graph. Each step's
    tables are stored, which cuts the lineage and lets Spark split the joins where one node
    has a large part of all edges."""
    spark = edges.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        return stage_table(rows, scratch_path(spark, "components"))

    edges = stored(ordered(edges))
    merged = spark.createDataFrame([], "node long, component long")
    while not edges.isEmpty():
        roots = stored(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component")))
        while not roots.join(roots.select(F.col("node").alias("component")), "component", "left_semi").isEmpty():
            roots = stored(relabelled(roots, "component", roots))
        merged = stored(relabelled(merged, "component", roots).union(roots))
        edges = stored(ordered(relabelled(relabelled(edges, "a", roots), "b", roots)))
    return merged.union(merged.select("component", "component").distinct())
