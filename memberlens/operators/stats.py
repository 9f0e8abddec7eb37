"""Column statistics, correlations and percentiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.ranking import RankSelector


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count of non-null values, mean, max and min of each column, one row per column.

    All columns are summarized in a single scan with partial aggregation; the one-row
    result is then turned into one row per column.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.max(x).alias(f"{c}__max"),
            F.min(x).alias(f"{c}__min"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__max").alias("max"),
                F.col(f"{c}__min").alias("min"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(rows))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over rows where all are non-null.

    Two aggregation passes: the first gives the row count and the column means, the second
    the sums of products of mean-centred values for each unordered pair. Centring first
    keeps the sums accurate for columns with large means, and plain sums keep both passes
    cheap to plan and run. corr = S_ab / sqrt(S_aa * S_bb); a constant column (min = max, so
    rounding in its mean cannot fake a spread), or fewer than two rows, gives null. Each pair is computed once and mirrored, so the matrix is exactly
    symmetric, and the diagonal is exactly 1 where defined. Only the one aggregated row,
    whose size depends on the column count, reaches the driver; the result has one row per
    ordered pair ``(col_a, col_b, corr)``.
    """
    spark = df.sparkSession
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    first = complete.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[(F.min(c) < F.max(c)).alias(f"_v{i}") for i, c in enumerate(cols)],
    ).head()
    n = first["_n"]
    k = len(cols)
    varies = [bool(first[f"_v{i}"]) for i in range(k)]
    values: dict[tuple[int, int], float | None] = {}
    if n >= 2:
        centred = [F.col(c) - F.lit(first[f"_m{i}"]) for i, c in enumerate(cols)]
        sums = complete.agg(
            *[F.sum(centred[i] * centred[j]).alias(f"_s{i}_{j}") for i in range(k) for j in range(i, k)]
        ).head()
        for i in range(k):
            for j in range(i, k):
                sii, sjj, sij = sums[f"_s{i}_{i}"], sums[f"_s{j}_{j}"], sums[f"_s{i}_{j}"]
                if varies[i] and varies[j] and sii > 0 and sjj > 0:
                    r = 1.0 if i == j else max(-1.0, min(1.0, sij / math.sqrt(sii * sjj)))
                else:
                    r = None
                values[(i, j)] = values[(j, i)] = r
    rows = [(a, b, values.get((i, j))) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return spark.createDataFrame(rows, "col_a string, col_b string, corr double")


def _tile_positions(tiles: Sequence[float], n: int) -> list[tuple[float, int, int, float]]:
    """For each tile, the 0-based positions of x[k] and x[k+1] and the weight d of the
    n+1 rule, with the clamping at both ends folded into the positions."""
    out = []
    for t in tiles:
        h = float(t) / 100.0 * (n + 1)
        k = math.floor(h)
        d = h - k
        if n == 1 or k <= 0:
            out.append((float(t), 0, 0, 0.0))
        elif k >= n:
            out.append((float(t), n - 1, n - 1, 0.0))
        else:
            out.append((float(t), k - 1, k, d))
    return out


def percentile_exclusive(
    df: DataFrame, col: str, tiles: Sequence[float] = (0, 5, 25, 50, 90, 95, 100)
) -> DataFrame:
    """Exact percentiles by the n+1 rule (Hyndman and Fan definition 6).

    Sort the n non-null values as x[1..n]; with h = t/100 (n+1), k = floor(h), d = h - k the
    value is x[1] when n = 1 or k <= 0, x[n] when k >= n and x[k] + d (x[k+1] - x[k])
    otherwise. The few ranked values needed are selected exactly without sorting the column
    (see :class:`memberlens.operators.ranking.RankSelector`). Returns ``(tile, value, n)``.
    """
    spark = df.sparkSession
    with RankSelector(df, col) as selector:
        n = selector.n
        plan = _tile_positions(tiles, n) if n else []
        picked = selector.values_at([p for _, lo, hi, _ in plan for p in (lo, hi)])
    if n == 0:
        return spark.createDataFrame([(float(t), None, 0) for t in tiles], "tile double, value double, n bigint")
    plan_df = spark.createDataFrame(plan, "tile double, lo long, hi long, d double")
    lo = picked.withColumnRenamed("position", "lo").withColumnRenamed("value", "x_lo")
    hi = picked.withColumnRenamed("position", "hi").withColumnRenamed("value", "x_hi")
    joined = plan_df.join(F.broadcast(lo), "lo").join(F.broadcast(hi), "hi")
    value = F.col("x_lo") + F.col("d") * (F.col("x_hi") - F.col("x_lo"))
    return joined.select("tile", value.alias("value"), F.lit(n).cast("bigint").alias("n"))


def approx_percentiles(
    df: DataFrame, col: str, tiles: Sequence[float] = (5, 25, 50, 90, 95), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles with rank error at most n / ``accuracy``; each value is one of
    the input values. One pass, with mergeable quantile summaries built map-side."""
    fractions = [float(t) / 100.0 for t in tiles]
    result = df.agg(F.percentile_approx(F.col(col).cast("double"), fractions, accuracy).alias("v"))
    tile_arr = F.array(*[F.lit(float(t)) for t in tiles])
    zipped = F.arrays_zip(tile_arr.alias("tile"), F.coalesce(F.col("v"), F.array_repeat(F.lit(None).cast("double"), len(tiles))).alias("value"))
    return result.select(F.inline(zipped)).select(F.col("tile").cast("double"), F.col("value").cast("double"))
