"""Line streams: sources, 5-second receipt batches and per-batch word counts.

A line belongs to the 5-second interval (aligned to the epoch) of its receipt time, even
when it reaches Spark in a later micro-batch, however late. No streaming state is kept: each
micro-batch is counted on its own and added to the stored totals of the intervals that it
touches (see :mod:`memberlens.streaming.totals`). Counts therefore never carry over between
intervals, no late line is dropped, and nothing grows in executor memory as the stream runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memberlens.functions.text import split_words
from memberlens.operators.relational import explode_with
from memberlens.streaming.totals import TotalsTable

LINE_SCHEMA = "received_at TIMESTAMP, value STRING"


def file_line_stream(spark: SparkSession, path: str, schema: str = LINE_SCHEMA, files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Lines landing as files in a folder, read incrementally in arrival order. A micro-batch takes
    all files that are there, or at most ``files_per_trigger``."""
    reader = spark.readStream.schema(schema).format(fmt)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).load(path)


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, stamped with their receipt time (for development use: the
    socket source keeps no offsets and cannot replay after a failure)."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).option("includeTimestamp", "true").load()
    return raw.select(F.col("timestamp").alias("received_at"), "value")


def batch_start(ts: Column | str, seconds: int = 5) -> Column:
    """Start of the epoch-aligned ``seconds`` interval holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def tag_batches(lines: DataFrame, seconds: int = 5) -> DataFrame:
    """Every line, unchanged, with the start of its receipt batch."""
    return lines.select(batch_start("received_at", seconds).alias("batch_start"), "received_at", "value")


def line_words(lines: DataFrame, seconds: int = 5) -> DataFrame:
    """One row per word of each line (split on single spaces, lower-cased), with the line's
    receipt batch."""
    tagged = tag_batches(lines, seconds).select("batch_start", "value")
    return explode_with(tagged, "value", "word", split_words).drop("value")


def batch_word_counts(batch: DataFrame, seconds: int = 5) -> DataFrame:
    """Occurrences per receipt interval and word within one micro-batch."""
    return line_words(batch, seconds).groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("cnt"))


def write_tagged_lines(lines: DataFrame, sink_path: str, checkpoint: str, seconds: int = 5, available_now: bool = True) -> StreamingQuery:
    """Append every line with its receipt batch to a Parquet folder (exactly once through the
    file sink's log and the checkpoint)."""
    writer = tag_batches(lines, seconds).writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{seconds} seconds")
    return writer.outputMode("append").start()


def _word_totals(path: str) -> TotalsTable:
    return TotalsTable(path, "batch_start timestamp, word string, cnt long")


def start_word_counts(lines: DataFrame, sink_path: str, checkpoint: str, seconds: int = 5, available_now: bool = True) -> StreamingQuery:
    """Count words per receipt interval into ``sink_path``, which holds each interval and word once."""
    totals = _word_totals(sink_path)

    def count(batch: DataFrame, epoch_id: int) -> None:
        totals.add(batch_word_counts(batch, seconds), epoch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{seconds} seconds")
    return writer.start()


def read_word_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Per receipt interval and word, the count over the whole stream so far:
    ``(batch_start, word, cnt)``."""
    return _word_totals(sink_path).read(spark)
