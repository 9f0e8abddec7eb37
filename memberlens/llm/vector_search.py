"""Exact top-k search by inner product, pruned block by block.

A vector is a document whose terms are its components. Vectors are ordered so that similar ones
are neighbours, and that order is cut into shards and those into blocks. A block keeps its
vectors (the forward index) and each term's largest and smallest weight. Their sum over a
query's terms bounds every score in the block, so a query visits a shard's blocks in the order
of their bounds and stops when the next bound is below its k-th best score. Each query starts
with the k-th best score of its own shard, which rules out most blocks of the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.session import checkpoint_dir

SHARD, BLOCK = 4096, 128  # vectors
_PIVOTS = 64
_SHARDS_A_GROUP = 25  # whose queries are compared with a shard at once
_LEAST = np.iinfo(np.int64).min


def _matrix(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Integer vectors as rows; missing last components are 0."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), max([width or 0, *sizes])), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _rows(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).ravel()))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; the fast way wherever doubles can hold every partial sum."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if largest < 1 << 53 else a @ b.T


def search_shard(
    queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray, highs: np.ndarray, lows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best ids and scores of a shard for each query, ties to smaller ids, and which of
    them are real: fewer than ``k`` vectors may reach the query's floor."""
    bounds = _products(np.maximum(queries, 0), highs) + _products(np.minimum(queries, 0), lows)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), _LEAST)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for turn in range(order.shape[1]):
        block = order[:, turn]
        worth = np.flatnonzero(bounds[np.arange(len(queries)), block] >= np.maximum(floors, best[:, -1]))
        if not len(worth):
            break
        for b in np.unique(block[worth]):
            own = worth[block[worth] == b]
            rows = slice(b * BLOCK, (b + 1) * BLOCK)
            scores = _products(queries[own], vectors[rows])
            scores[query_ids[own, None] == ids[rows]] = _LEAST
            scores = np.concatenate([best[own], scores], axis=1)
            found = np.concatenate([best_ids[own], np.broadcast_to(ids[rows], (len(own), len(ids[rows])))], axis=1)
            first = np.lexsort((found, ~scores), axis=1)[:, :k]
            best[own], best_ids[own] = np.take_along_axis(scores, first, axis=1), np.take_along_axis(found, first, axis=1)
    return best_ids, best, (best >= floors[:, None]) & (best > _LEAST)


def top_k_search(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the highest inner product.

    ``vector_col`` holds arrays of whole numbers (long); a shorter array's missing components are
    0. Returns ``query_id``, ``rank`` from 1, the found row's id under ``id_col`` and ``score``,
    ties to the smaller id. Rows with a null id, a null vector or a null component take no part.
    Rows that repeat id and vector count once, and a row never finds one with its own id.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    vector = F.col(vector_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(_PIVOTS).select("vector").collect()
    width = max([len(r["vector"]) for r in drawn], default=0)
    pivots = np.array([r["vector"] + [0] * (width - len(r["vector"])) for r in drawn], np.float64)
    size = rows.count()

    def near(batches):
        for batch in batches:
            own = _matrix(batch.column("vector"), width)[:, :width].astype(np.float64)
            pivot = (own @ pivots.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot)], [*batch.schema.names, "pivot"])

    placed = rows.mapInArrow(near, "id long, vector array<long>, asks boolean, pivot long") if drawn else rows.withColumn("pivot", F.lit(0).cast("long"))
    ranged = placed.repartitionByRange(-(-size // SHARD) or 1, "pivot", F.xxhash64("id")).sortWithinPartitions("pivot", F.xxhash64("id"), "vector")

    def index(batches):
        tables = [pa.Table.from_batches([b]) for b in batches if b.num_rows]
        if not tables:
            return
        table = pa.concat_tables(tables).combine_chunks()
        ids, own = table["id"].to_numpy(), _matrix(table["vector"].chunk(0))
        asks = table["asks"].to_numpy(zero_copy_only=False)
        new = np.append(True, (ids[1:] != ids[:-1]) | (own[1:] != own[:-1]).any(axis=1))
        ids, own, asks = ids[new], own[new], asks[new]
        starts = np.arange(0, len(ids), BLOCK)
        highs, lows = np.maximum.reduceat(own, starts), np.minimum.reduceat(own, starts)
        floors = np.full(int(asks.sum()), _LEAST)
        if len(floors):
            floors = search_shard(own[asks], ids[asks], floors, own, ids, highs, lows, k)[1][:, -1]
        columns = [ids, own, highs, lows, ids[asks], own[asks], floors]
        lists = [pa.ListArray.from_arrays(pa.array([0, c.size], pa.int32()), pa.array(c.ravel())) for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), *lists], names)

    names = ["shard", "ids", "vectors", "highs", "lows", "query_ids", "queries", "floors"]
    shards = ranged.mapInArrow(index, "shard long, " + ", ".join(f"{n} array<long>" for n in names[1:])).checkpoint()
    last = shards.agg(F.max("shard")).head()[0] or 0

    # Every group of queries meets every shard once, one such pair at a time.
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n).cast("long")))
    group = F.floor(F.col("shard") / _SHARDS_A_GROUP)
    asked = shards.where("size(query_ids) > 0").select(group.alias("group"), "query_ids", "queries", "floors", numbers(last).alias("shard"))
    held = shards.select("shard", "ids", "vectors", "highs", "lows", numbers(last // _SHARDS_A_GROUP).alias("group"))

    def compare(asking, shard):
        if not asking.num_rows or not shard.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "id", "score")})
        flat = lambda table, name: table[name].combine_chunks().flatten().to_numpy()
        ids, query_ids = flat(shard, "ids"), flat(asking, "query_ids")
        own, high, low = (flat(shard, n) for n in ("vectors", "highs", "lows"))
        wide = len(own) // len(ids)
        parts = [(np.array(q).reshape(len(i), -1)) for q, i in zip(asking["queries"].to_pylist(), asking["query_ids"].to_pylist())]
        queries = np.zeros((len(query_ids), wide), np.int64)
        at = 0
        for part in parts:
            shared = min(wide, part.shape[1])
            queries[at : at + len(part), :shared] = part[:, :shared]
            at += len(part)
        found, scores, real = search_shard(queries, query_ids, flat(asking, "floors"), own.reshape(-1, wide), ids, high.reshape(-1, wide), low.reshape(-1, wide), k)
        return pa.table({"query_id": np.repeat(query_ids, real.sum(axis=1)), "id": found[real], "score": scores[real]})

    found = asked.groupBy("shard", "group").cogroup(held.groupBy("shard", "group")).applyInArrow(compare, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
