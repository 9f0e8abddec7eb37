"""Spam screening of a line stream with a model learned from moderated messages."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memberlens.operators.models import class_one_probability, require_two_classes
from memberlens.operators.relational import repartition_cached
from memberlens.plans.learning import spam_pipeline


def save_spam_model(messages: DataFrame, path: str) -> None:
    """Fit the spam model on all labelled messages and save it in the new folder ``path``."""
    text = F.coalesce("message", F.lit("")).alias("text")
    train = repartition_cached(messages.where("spam is not null").select(text, F.col("spam").cast("double").alias("label")))
    require_two_classes(train)
    spam_pipeline().fit(train).save(path)
    train.unpersist()


def screen_lines(lines: DataFrame, model_path: str) -> DataFrame:
    """Each line with its ``probability`` of being spam and whether it is ``flagged`` (above 0.5).
    A line is judged by its text alone; a null line counts as an empty one."""
    scored = PipelineModel.load(model_path).transform(lines.withColumn("text", F.coalesce("value", F.lit(""))))
    spam = class_one_probability()
    return scored.select("received_at", "value", spam.alias("probability"), (spam > 0.5).alias("flagged"))


def start_spam_screen(lines: DataFrame, model_path: str, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Screen a line stream with a saved model into a Parquet folder. The checkpoint and the
    sink's own log see to it that a restarted stream neither loses nor repeats a line."""
    writer = screen_lines(lines, model_path).writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).outputMode("append").start()
