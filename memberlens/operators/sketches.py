"""Approximate aggregates for logs too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, col: str, lg_k: int = 12, count_col: str = "approx_cnt") -> DataFrame:
    """Estimated number of distinct non-null ``col`` values per ``key``, from an HLL sketch
    per key (Apache DataSketches, 2^``lg_k`` buckets).

    While a key has few values its sketch keeps them as hashed coupons, so small counts come
    out exact; past that it holds at most a few KB with about 1.6% standard error at
    ``lg_k`` = 12. Sketches are built map-side and merged, so a key holding a third of all
    rows costs one small sketch per map task.

    A sketch built in one pass would be read with an estimator that depends on the order the
    values arrived, so the same set could give different estimates under different
    partitionings or with repeated rows. Each sketch is therefore passed through a union
    (with itself) and read from its buckets alone, which depend only on the set of values.
    """
    sketch = F.hll_sketch_agg(F.col(col), lg_k)
    per_key = df.groupBy(key).agg(sketch.alias("_sketch"))
    return per_key.select(key, F.hll_sketch_estimate(F.hll_union("_sketch", "_sketch")).alias(count_col))


def approx_top_values(df: DataFrame, col: str, k: int = 20, count_col: str = "approx_cnt", tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent values of a text column (null is a value), in one pass.

    Every task keeps a sketch of at most ``tracked`` values and their counts, and the sketches are
    merged, so nothing that grows with the number of distinct values is shuffled. Values far more
    frequent than one in ``tracked`` rows are counted exactly or nearly so.
    """
    marked = df.select(F.when(F.col(col).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(col))).alias("_value"))
    top = marked.agg(F.expr(f"approx_top_k(_value, {k}, {tracked})").alias("_top")).select(F.explode("_top").alias("_top"))
    value = F.when(F.col("_top.item") != "", F.substring(F.col("_top.item"), 2, 2**31 - 1))
    return top.select(value.alias(col), F.col("_top.count").alias(count_col)).orderBy(F.col(count_col).desc(), F.col(col).asc_nulls_first())
