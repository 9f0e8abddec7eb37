"""Load of the live click log into a stored table split by visit day, each visit once."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from memberlens.functions.time import utc_day
from memberlens.operators.relational import partitions_for
from memberlens.sources.files import exists

VISITS_PER_TASK = 250_000


def _stored_schema(visits: StructType) -> StructType:
    return StructType(list(visits)).add("visit_day", "date").add("load", "string")


def start_visit_load(visits: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the streamed ``visits`` to the table in ``table_path``, under the UTC day of the visit.

    A copy of a stored visit has the visit's time, so it is looked for in the days that a
    micro-batch touches and nowhere else, however late it comes. Files are kept apart by checkpoint
    and micro-batch: a micro-batch that runs again after a failure replaces its own files, and
    another load of the same log adds nothing. A large micro-batch is spread over more tasks, of about
    ``VISITS_PER_TASK`` visits each.
    """
    spark = visits.sparkSession
    schema = _stored_schema(visits.schema)
    spark.createDataFrame([], schema).write.mode("append").partitionBy("visit_day", "load").parquet(table_path)
    own = hashlib.md5(checkpoint.encode()).hexdigest()[:12]

    def store(batch: DataFrame, epoch_id: int) -> None:
        load = f"{own}-{epoch_id}"
        days = dict(batch.groupBy(utc_day("visit_ts")).agg(F.count(F.lit(1))).collect())
        parts = partitions_for(spark, sum(days.values()), VISITS_PER_TASK)
        # Spread before copies are dropped, which sorts the visits of a task.
        new = batch.repartition(parts, "visit_id").dropDuplicates(["visit_id"]).withColumn("visit_day", utc_day("visit_ts"))
        # Only the folders of these days are listed and read, however long the table is.
        folders = [f for f in (f"{table_path}/visit_day={day}" for day in days) if exists(spark, f)]
        fresh = new
        if folders:
            stored = batch.sparkSession.read.schema(schema).option("basePath", table_path).parquet(*folders).where(F.col("load") != load)
            # Joined by visit_id alone, with the day as a condition, so that the new visits stay in their partitions.
            same_day = F.datediff(new["visit_day"], stored["visit_day"]) == 0
            fresh = new.join(stored, (new["visit_id"] == stored["visit_id"]) & same_day, "left_anti")
        fresh = fresh.withColumn("load", F.lit(load))
        # By range, so that a day is in few files, many days are written at once and a busy day is split.
        writer = fresh.select(schema.names).repartitionByRange(parts, "visit_day", "visit_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("visit_day", "load").parquet(table_path)

    writer = visits.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_visit_table(spark: SparkSession, table_path: str, visits: StructType) -> DataFrame:
    """The stored visits with ``visit_day``; a filter on it reads only those days."""
    return spark.read.schema(_stored_schema(visits)).parquet(table_path).drop("load")
