"""Totals per receipt interval that a stream keeps up to date, each stored exactly once.

Intervals are stored in slices of time. A micro-batch reads the slices that its lines fall in, adds
its own counts and writes those slices anew; all others stay as they are. A list of the slices'
current folders is written last, and readers go by the newest list. So they see a micro-batch as a
whole or not at all, and a total is one row however many micro-batches had a part in it. A
micro-batch that runs again after a failure starts from the list before its own and ends in the same totals.
"""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from memberlens.sources.files import exists, located

_KEPT = 5  # lists that readers may still be using
_LIST = "slice long, folder string"


class TotalsTable:
    """Totals with the columns of ``schema``: the interval's ``batch_start``, other keys, and last the sum.

    The table in ``path`` belongs to one stream and its checkpoint. What newer slices replace is
    deleted a few micro-batches later by the run that wrote it, so the number of files grows with
    the time that the lines cover, and not with the number of micro-batches.
    """

    def __init__(self, path: str, schema: str, slice_seconds: int = 600):
        self.path, self.schema, self.slice_seconds = path.rstrip("/"), StructType.fromDDL(schema), slice_seconds
        *self.keys, self.total = self.schema.names
        self._lists: list[tuple[str, dict[int, str]]] = []  # the last ones of this run, with what they name
        self._written: dict[str, set[int]] = {}  # this run's folders and the slices in them

    def read(self, spark: SparkSession) -> DataFrame:
        """All totals, each once."""
        return self._slices(spark, self._newest(spark))

    def add(self, counts: DataFrame, epoch_id: int) -> DataFrame:
        """Add a micro-batch's ``counts`` and return the new totals of the intervals in them."""
        spark = counts.sparkSession
        part = F.floor(F.unix_seconds("batch_start") / self.slice_seconds).cast("long")
        new = counts.select(*self.keys, F.col(self.total).cast("long").alias(self.total)).persist()
        touched = [r[0] for r in new.select(part).distinct().collect()]
        before = self._newest(spark, epoch_id)
        stored = self._slices(spark, {s: before[s] for s in touched if s in before})
        totals = stored.unionByName(new).groupBy(*self.keys).agg(F.sum(self.total).alias(self.total))
        folder = f"{epoch_id:012d}-{uuid.uuid4().hex}"
        if touched:
            # A file or a few per slice: small slices share a task, and a large one is split.
            totals.withColumn("slice", part).hint("rebalance", "slice").write.partitionBy("slice").parquet(f"{self.path}/{folder}")
        written = dict.fromkeys(touched, folder)
        current = {**before, **written}
        spark.createDataFrame(list(current.items()), _LIST).coalesce(1).write.parquet(f"{self.path}/lists/{folder}")
        self._delete_replaced(spark, folder, current, set(touched))
        new.unpersist()
        return self._slices(spark, written).join(new.select("batch_start").distinct(), "batch_start", "left_semi").select(self.schema.names)

    def _newest(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """Every slice's folder by the newest complete list, or the newest from before a micro-batch."""
        if before is not None and self._lists and int(self._lists[-1][0].split("-")[0]) < before:
            return self._lists[-1][1]
        fs, lists = located(spark, f"{self.path}/lists")
        names = [s.getPath().getName() for s in fs.listStatus(lists)] if fs.exists(lists) else []
        for name in sorted(names, reverse=True):
            earlier = before is None or int(name.split("-")[0]) < before
            if earlier and exists(spark, f"{self.path}/lists/{name}/_SUCCESS"):
                return {r[0]: r[1] for r in spark.read.schema(_LIST).parquet(f"{self.path}/lists/{name}").collect()}
        return {}

    def _slices(self, spark: SparkSession, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}/slice={s}" for s, f in folders.items()])

    def _delete_replaced(self, spark: SparkSession, name: str, current: dict[int, str], slices: set[int]) -> None:
        """Delete this run's folders that the last ``_KEPT`` lists no longer name, and older lists."""
        self._written[name] = slices
        self._lists.append((name, current))
        gone = [f"lists/{old}" for old, _ in self._lists[:-_KEPT]]
        self._lists = self._lists[-_KEPT:]
        named = {(folder, s) for _, folders in self._lists for s, folder in folders.items()}
        for folder, own in list(self._written.items()):
            left = {s for s in own if (folder, s) in named}
            gone += [f"{folder}/slice={s}" for s in own - left] if left else [folder]
            if left:
                self._written[folder] = left
            else:
                del self._written[folder]
        for old in gone:
            fs, path = located(spark, f"{self.path}/{old}")
            fs.delete(path, True)
