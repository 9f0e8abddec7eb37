"""Relational building blocks: zero-filled feature joins, grouped counts and top-k."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def null_to_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace null by 0 in ``cols`` (NaN is left alone, unlike ``fillna``)."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)))
    return out


def left_join_features(
    base: DataFrame, tables: Mapping[str, tuple[DataFrame, Sequence[str]]] | Sequence[tuple[DataFrame, Sequence[str]]], key: str
) -> DataFrame:
    """Left outer equi-join of ``base`` to each feature table on ``key``, then zero-fill.

    Every base row survives; a key repeated on the right multiplies rows, one per
    combination. Feature-table keys absent from ``base`` are ignored. All joins use the same
    key, so once the base is hash-partitioned on it Spark reuses that partitioning for every
    join instead of reshuffling the growing result.
    """
    items = tables.values() if isinstance(tables, Mapping) else tables
    out = base
    filled: list[str] = []
    for table, cols in items:
        right = table.select(key, *cols)
        out = out.join(right, key, "left")
        filled.extend(cols)
    return null_to_zero(out, filled)


def group_count(df: DataFrame, keys: Sequence[str], count_col: str = "cnt") -> DataFrame:
    """Rows per key; null is a group of its own. Partial counts are combined map-side, so
    a hot key costs one row per map task in the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def count_distinct_per_key(df: DataFrame, key: str, col: str, count_col: str = "cnt") -> DataFrame:
    """Exact number of distinct non-null ``col`` values per ``key`` (null key is a group).

    Spark plans this as a de-duplication on (key, col) followed by a count per key, so a key
    holding a large share of rows is spread over many tasks in the first shuffle.
    """
    return df.groupBy(key).agg(F.count_distinct(F.col(col)).alias(count_col))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k then a merge, so
    no global sort of the input is needed."""
    return df.orderBy(*order).limit(k)


def top_k_by_count(df: DataFrame, key: str, k: int = 20, count_col: str = "cnt") -> DataFrame:
    """The ``k`` most frequent values of ``key``; ties by key ascending, null first."""
    counts = group_count(df, [key], count_col)
    return top_k(counts, [F.col(count_col).desc(), F.col(key).asc_nulls_first()], k)


def top_by_distinct(df: DataFrame, key: str, col: str, k: int = 1, count_col: str = "cnt") -> DataFrame:
    """The ``k`` keys with the most distinct ``col`` values; ties by key ascending, null last."""
    counts = count_distinct_per_key(df, key, col, count_col)
    return top_k(counts, [F.col(count_col).desc(), F.col(key).asc_nulls_last()], k)


def partitions_for(spark: SparkSession, rows: int, rows_per_partition: int) -> int:
    """As many partitions as ``spark.sql.shuffle.partitions`` says, or more if they would get over
    ``rows_per_partition`` rows each, so that a task's memory doesn't grow with the table."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_partition))


def repartition_cached(df: DataFrame, rows_per_partition: int | None = None) -> DataFrame:
    """Spread rows over partitions of ``rows_per_partition`` (default: over as many as
    ``spark.sql.shuffle.partitions`` says) and keep them for reuse; rows are unchanged.

    Iterative fits read their input once per iteration, and some (tree forests) draw samples per
    partition. Rows are placed and ordered by a hash of their content, so neither the number of
    cores nor the order in which rows arrive changes a fitted model.
    """
    target = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if rows_per_partition:
        target = df.count() // rows_per_partition + 1
    content = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    return df.withColumn("_content", content).repartition(target, "_content").sortWithinPartitions("_content").drop("_content").persist()


def explode_with(df: DataFrame, col: str, out: str, fn: Callable[[Column], Column]) -> DataFrame:
    """One row per element of ``fn(col)``, keeping the input columns; ``fn`` maps a column
    to an array column (for example a tokenizer), so the work stays in the JVM."""
    return df.withColumn(out, F.explode(fn(F.col(col))))


def sql_over(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL whose ``{name}`` placeholders refer to the given DataFrames, which may be
    results of earlier SQL, so queries stack like views without registering global names."""
    return spark.sql(query, **tables)
