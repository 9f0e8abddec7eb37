"""Feature preparation: vectors, labels, indexers and key-based splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorAssembler, VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def require_non_null(df: DataFrame, cols: Sequence[str]) -> None:
    """Raise naming the first column of ``cols`` that holds a null (one pass for all)."""
    nulls = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]).head()
    bad = [c for c in cols if nulls[c]]
    if bad:
        raise ValueError(f"column {bad[0]} holds {nulls[bad[0]]} null value(s); features must be complete")


def assemble_features(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), output_col: str = "features", check_nulls: bool = True) -> DataFrame:
    """Gather numeric columns, in the order given, into one unscaled vector column.

    With ``check_nulls`` a null in any feature raises an error naming the column before any
    row is returned.
    """
    if check_nulls:
        require_non_null(df, cols)
    cast = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    return VectorAssembler(inputCols=list(cols), outputCol=output_col).transform(cast).select(*keep, output_col)


def labeled_examples(df: DataFrame, label_col: str, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """A double ``label`` plus a ``features`` vector of ``cols`` (converted straight to double,
    never narrowed first), keeping the ``keep`` columns."""
    assembled = df.select(*keep, F.col(label_col).cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in cols])
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(assembled).select(*keep, "label", "features")


def as_arrays(df: DataFrame, vector_col: str = "features") -> DataFrame:
    """Replace a vector column by an ``array<double>`` for plain-table consumers."""
    return df.withColumn(vector_col, vector_to_array(vector_col))


# Storage form of an ML vector: type 0 is sparse (size, indices, values), type 1 dense (values).
_VECTOR_STRUCT = "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def vector_parts(vector_col: str) -> Column:
    """The stored parts of a vector column as a struct ``(type, size, indices, values)``.

    Read through the vector's JSON form, which Spark writes from its storage struct, so a
    sparse vector's indices and values come out as they are, without expanding it to a
    dense array first.
    """
    return F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))), _VECTOR_STRUCT)["v"]


def sparse_vector(size: str, indices: str, values: str) -> Column:
    """A sparse vector from its parts (``indices`` ascending), built in the JVM through its JSON form."""
    parts = F.struct(F.lit(0).alias("type"), F.col(size).alias("size"), F.col(indices).alias("indices"), F.col(values).alias("values"))
    return F.from_json(F.to_json(F.struct(parts.alias("v"))), StructType().add("v", VectorUDT()))["v"]


def fit_label_indexer(df: DataFrame, col: str, output_col: str = "label_index") -> StringIndexerModel:
    """Index label values by frequency, most frequent first, ties by value ascending."""
    indexer = StringIndexer(inputCol=col, outputCol=output_col, stringOrderType="frequencyDesc", handleInvalid="error")
    return indexer.fit(df.where(F.col(col).isNotNull()))


def label_decoder(model: StringIndexerModel, input_col: str, output_col: str) -> IndexToString:
    """Turn indices from ``model`` back into label text; an unknown index is an error."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=model.labels)


def fit_category_indexer(df: DataFrame, input_col: str, output_col: str, max_categories: int) -> VectorIndexerModel:
    """Mark vector slots with at most ``max_categories`` distinct values as categorical."""
    return VectorIndexer(inputCol=input_col, outputCol=output_col, maxCategories=max_categories, handleInvalid="error").fit(df)


def key_split(df: DataFrame, key: str | Sequence[str], weights: Sequence[float] = (0.9, 0.1), seed: int = 11, names: Sequence[str] = ("train", "test"), part_col: str = "part") -> DataFrame:
    """Assign each row to one part by a seeded hash of its key.

    The draw depends only on the key and the seed, not on partitioning or row order, so a
    re-run (or a retried task) reproduces it, and rows sharing a key share a part.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hashed = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    draw = hashed.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds[:-1], names[:-1]))):
        expr = F.when(draw < bound, F.lit(name)).otherwise(expr)
    return df.withColumn(part_col, expr)
