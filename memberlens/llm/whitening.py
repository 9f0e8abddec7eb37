"""Whitening of embeddings: uncorrelated components of variance 1, strongest first.

The components come from a QR factorization of the centred vectors, which are far too many for one
machine. Only their Gram matrix is needed at a time, and that is a sum over rows. Its Cholesky
factor makes the rows nearly orthogonal; the Gram matrix of the result gives the next factor, until
nothing is left to correct. The first factor is taken of a slightly shifted matrix, so that it exists
however unequal the components are. The product of all factors has the singular values
and directions of the vectors, at full precision.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

_EPS = np.finfo(np.float64).eps
_PASSES = 12  # three or four are usual
_LEAST = 1e-10  # components with less than this part of the largest deviation are rounding errors


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sum_over_rows(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum ``part(block)``, an array of fixed size, over all blocks of vectors."""

    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0), width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = vectors.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("place").collect()])


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, by substitution."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular Cholesky factor of ``gram``, shifted as much as it takes to exist."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * _EPS * np.trace(gram))


@dataclass
class Whitening:
    """A fitted whitening. ``sums`` are the vectors' sums per dimension, exact for whole numbers."""

    n: int
    sums: np.ndarray
    shift: np.ndarray  # what centring by sums / n leaves of the mean, by rounding
    directions: np.ndarray  # one column per component, scaled to variance 1
    explained: np.ndarray  # each component's part of the whole variance
    identity_error: float = 0.0

    @property
    def width(self) -> int:
        return len(self.sums)

    def apply(self, df: DataFrame, vector_col: str, out: str = "whitened") -> DataFrame:
        """Add the components of every vector that the fit could use; other rows are left out.
        A column named ``out`` is replaced."""
        kept = [f for f in df.schema if f.name.lower() != out.lower()]
        schema = StructType(kept).add(out, ArrayType(DoubleType()))
        names, project, width, k = schema.names, self._project(), self.width, self.directions.shape[1]

        def run(batches):
            for batch in batches:
                values = project(_matrix(batch.column(vector_col), width))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * k, pa.int32()), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names[:-1]], lists], names)

        return df.where(usable(vector_col, width)).mapInArrow(run, schema)

    def _project(self) -> Callable[[np.ndarray], np.ndarray]:
        centre, directions = _centring(self.n, self.sums, self.shift), self.directions
        return lambda block: centre(block) @ directions


def _centring(n: int, sums: np.ndarray, shift: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    mean = sums / max(n, 1)
    return lambda block: (block - mean) - shift


def usable(vector_col: str, width: int | None = None) -> Column:
    """Whether a vector is there, has only finite components and, if given, the right width."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) == width if width is not None else F.size(vector) > 0), F.lit(False))


def fit_whitening(df: DataFrame, vector_col: str, components: int = 32) -> Whitening:
    """Fit the ``components`` strongest components of a column of numeric arrays.

    Null vectors and those with null or non-finite components take no part, and neither do vectors
    of another width than most have. Repeated rows all count. There are fewer components if the
    vectors vary in fewer directions, and none for an empty table or a single vector.
    ``df`` is read once per pass, about seven times.
    """
    widths = df.where(usable(vector_col)).groupBy(F.size(vector_col).alias("width")).count()
    most = widths.orderBy(F.desc("count"), F.desc("width")).head()
    if most is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    width, n = most
    vectors = df.where(usable(vector_col, width)).select(vector_col)
    whole = df.schema[vector_col].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    number = np.int64 if whole else np.float64
    sums = _sum_over_rows(vectors, width, lambda block: block.astype(number).sum(axis=0), "long" if whole else "double")
    rough = _centring(n, sums, np.zeros(width))
    shift = _sum_over_rows(vectors, width, lambda block: rough(block).sum(axis=0), "double") / n
    centre = _centring(n, sums, shift)

    factors: list[np.ndarray] = []

    def gram(block: np.ndarray) -> np.ndarray:
        rows = centre(block)
        for factor in factors:
            rows = _solve(rows, factor)
        return rows.T @ rows

    for _ in range(_PASSES):
        left = _sum_over_rows(vectors, width, gram, "double").reshape(width, width)
        # Done when the columns are orthonormal; a column of a direction without variance stays 0.
        if factors and np.abs(left @ left - left).max() < 1e-13 * width:
            break
        size = np.trace(left)
        if size == 0:
            break
        factors.append(_factor(left, 0.0 if factors else 11 * (n * width + width * (width + 1)) * _EPS / 2 * size))
    values, axes = np.linalg.eigh(left)
    product = np.sqrt(np.maximum(values, 0))[:, None] * axes.T
    for factor in reversed(factors):
        product = product @ factor
    _, deviations, directions = np.linalg.svd(product)
    kept = min(components, int((deviations > _LEAST * deviations[0]).sum()))
    directions = directions[:kept] * np.sign(directions[np.arange(kept), np.abs(directions[:kept]).argmax(axis=1)])[:, None]
    model = Whitening(n, sums, shift, directions.T * np.sqrt(n) / deviations[:kept], deviations[:kept] ** 2 / max((deviations**2).sum(), _EPS**9))
    if kept:
        project = model._project()
        spread = _sum_over_rows(vectors, width, lambda block: (lambda w: w.T @ w)(project(block)), "double").reshape(kept, kept) / n
        model.identity_error = float(np.abs(spread - np.eye(kept)).max())
    return model
