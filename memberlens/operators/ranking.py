"""Global positions in sorted order, computed without funnelling rows into one partition.

A window ``row_number() OVER (ORDER BY x)`` has no partition key, so Spark moves every row
into a single task. Instead the rows are range-partitioned on the sort key, pinned with a
reliable checkpoint (range bounds are sampled and could differ between two evaluations),
counted per partition, and each partition's count turned into a starting offset. The offset
table has one row per partition, so broadcasting it is bounded by the partition count, not
by the data.

When only a few positions are wanted (percentiles, rank lookups), :class:`RankSelector`
finds them exactly without sorting or pinning the column at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.session import checkpoint_dir

_PART_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def _partition_offsets(tagged: DataFrame) -> DataFrame:
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "_part", "_rows", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )


def _index_in_partition_order(pinned: DataFrame, index_col: str) -> tuple[DataFrame, DataFrame]:
    """Number the rows of ``pinned`` 0..n-1 in partition order, then row order."""
    tagged = pinned.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_mid", _PART_SHIFT)
    )
    offsets = _partition_offsets(tagged)
    indexed = tagged.join(F.broadcast(offsets.select("_part", "_offset")), "_part").withColumn(
        index_col,
        F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_part"), _PART_SHIFT),
    )
    return indexed.drop("_mid", "_part", "_offset"), offsets


def row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the consecutive 0-based position of each row in the order ``order_by``.

    Equal sort keys take consecutive positions in an unspecified order. The result does not
    depend on how the input is partitioned.
    """
    indexed, _ = row_index_with_counts(df, order_by, index_col, num_partitions)
    return indexed


def row_index_with_counts(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str = "position",
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`row_index`, also returning the per-partition counts (``_rows``), whose sum
    is the row count without another pass over the data."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Equal keys may take their positions in any order, so a hashed row id breaks ties: a
    # key shared by a third of all rows is then split across many range partitions.
    salted = df.withColumn("_tie", F.xxhash64(F.monotonically_increasing_id()))
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by] + [F.col("_tie")]
    ranged = salted.repartitionByRange(n, *keys).sortWithinPartitions(*keys).drop("_tie")
    pinned = ranged.checkpoint(eager=True)
    return _index_in_partition_order(pinned, index_col)


def index_in_read_order(df: DataFrame, index_col: str = "line_index") -> DataFrame:
    """Number the rows of a file scan 0..n-1 in file order (file path, then byte offset).

    Spark packs file splits into partitions by size, so partition order is not file order, but
    each split is read whole, in order, by one task. One small aggregate per split (its row count
    and first row id) gives every split a starting offset in (file, offset) order; a row's index
    is its split's offset plus its place within the split. How files are cut into splits depends on
    the cores at hand, so the rows are read once and pinned by a reliable checkpoint. They are never
    shuffled; the offsets table has one row per split.
    """
    checkpoint_dir(df.sparkSession)
    pinned = df.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint()
    splits = pinned.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    indexed = pinned.join(F.broadcast(offsets), ["_path", "_block"]).withColumn(index_col, F.col("_offset") + F.col("_mid") - F.col("_first"))
    return indexed.drop("_path", "_block", "_mid", "_first", "_offset")


class RankSelector:
    """Exact values at chosen 0-based positions of the ascending order of one column (nulls
    left out, NaN last), found without sorting the column.

    Rows are counted per range of values, between approximate quantiles. A range that holds a wanted
    position is split again in the same way, until it is down to one value. So no task ever ranks
    rows, however many there are or share a value, and what reaches the driver is a count per range.
    The column is cached while the selector is open: use it in a ``with`` statement.
    """

    def __init__(self, df: DataFrame, col: str, buckets: int = 1000):
        self.spark, self.buckets = df.sparkSession, buckets
        self.values = df.select(F.col(col).cast("double").alias("value")).where("value is not null").persist()
        endless = float("inf")
        finite = F.when(F.abs("value") < endless, F.col("value"))
        counts = [F.count_if(F.col("value") == -endless), F.count(finite), F.count_if(F.col("value") == endless), F.count(F.lit(1))]
        self._low, self._finite, self._high, self.n, self._least, self._most = self.values.agg(*counts, F.min(finite), F.max(finite)).head()

    def __enter__(self) -> RankSelector:
        return self

    def __exit__(self, *error) -> None:
        self.values.unpersist()

    def values_at(self, positions: Sequence[int]) -> DataFrame:
        """``(position, value)`` for each wanted position below ``n``."""
        wanted = sorted({int(p) for p in positions if 0 <= int(p) < self.n})
        above = self._low + self._finite
        found = {p: float("-inf" if p < self._low else "inf" if p < above + self._high else "nan") for p in wanted if not self._low <= p < above}
        ranges = [(self._least, self._most, self._low, self._finite)] if self._finite else []
        while ranges:
            open_ranges = []
            for least, most, start, rows in ranges:
                held = [p for p in wanted if start <= p < start + rows]
                if held and least < most:
                    open_ranges.append((least, most, start, rows))
                found |= dict.fromkeys(held, least)
            ranges = self._split(open_ranges) if open_ranges else []
        return self.spark.createDataFrame(sorted(found.items()), "position long, value double")

    def _split(self, ranges: list[tuple[float, float, int, int]]) -> list[tuple[float, float, int, int]]:
        """Cut ranges ``(least, most, start, rows)`` into smaller ones; each one's largest value gets its own."""
        inside = [F.col("value").between(least, most) for least, most, _, _ in ranges]
        rows = self.values.where(reduce(or_, inside))
        starts = [r[0] for r in ranges]
        fractions = [i / self.buckets for i in range(1, self.buckets)]
        quantiles = _bucketed(rows, starts).groupBy("bucket").agg(F.percentile_approx("value", fractions, 10 * self.buckets)).collect()
        middles = [least / 2 + most / 2 for least, most, _, _ in ranges]
        bounds = {*starts, *middles, *[r[1] for r in ranges], *[v for q in quantiles for v in q[1]]}
        counts = _bucketed(rows, bounds).groupBy("bucket").agg(F.min("value"), F.max("value"), F.count(F.lit(1))).collect()
        parts, at, before = [], 0, {r[0]: r[2] for r in ranges}
        for _, least, most, n in sorted(map(tuple, counts)):
            at = before.get(least, at)
            parts.append((least, most, at, n))
            at += n
        return parts


def _bucketed(values: DataFrame, bounds: Sequence[float]) -> DataFrame:
    """Add the number of the range of ``bounds`` that each value is in; a bound begins its range."""
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    return Bucketizer(splits=splits, inputCol="value", outputCol="bucket").transform(values)


def rank_lookup(values: DataFrame, value_col: str, positions: Sequence[int]) -> DataFrame:
    """The values at the given 0-based positions of the ascending order of ``value_col``.

    Nulls are left out. Positions past the end give no row.
    """
    with RankSelector(values, value_col) as selector:
        return selector.values_at(positions)
