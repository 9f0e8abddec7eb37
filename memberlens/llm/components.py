"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.session import checkpoint_dir


_LARGE = 100_000  # rows


def add_group_minimum(rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add the smallest ``value`` among all rows with the same ``key``, which isn't null.

    A group of more than 100,000 rows never meets in one task: minima of such groups, at most one
    for every 100,000 rows, are sent to the rows instead.
    """
    least = rows.groupBy(key).agg(F.min(value).alias(out), F.count(F.lit(1)).alias("_rows"))
    large = F.broadcast(least.where(F.col("_rows") > _LARGE).drop("_rows"))
    small = least.where(F.col("_rows") <= _LARGE).drop("_rows")
    return rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(small, key))


def _star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node, and the node itself, to its smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    joined = add_group_minimum(both, "node", "other", "least")
    return joined.where("other > node").select(F.col("other").alias("a"), F.least("least", "node").alias("b")).distinct()


def _shorten(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Links go from ``a`` to a smaller ``b``."""
    joined = add_group_minimum(links, "a", "b", "least")
    moved = F.array(*[F.struct(F.col(c).alias("a"), F.col("least").alias("b")) for c in ("a", "b")])
    return joined.select(F.inline(moved)).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its
    smallest node, which has a row too.

    Alternates two rewrites that keep the graph's components and pull every node towards its
    smallest neighbour, until each component is a star. The number of passes grows with the
    logarithm of the longest path. Each pass is pinned by a reliable checkpoint. The links of a
    node that has very many are spread over several tasks.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before:
            break
        before = state
        links = _shorten(_star(links)).checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
