"""Per-batch word totals written as search-index documents.

Each micro-batch is queried with SQL as a table of words, grouped by receipt interval and word, and
added to the stored totals (see :mod:`memberlens.streaming.totals`). The intervals that it touched
are then written to the index under a document id built from the interval and the word, so
rewriting a batch replaces its documents instead of adding copies, and a line arriving late
updates its interval's documents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memberlens.streaming.lines import line_words
from memberlens.streaming.totals import TotalsTable

# Totals per receipt interval and word over one micro-batch's words, as a table.
BATCH_TOTALS_SQL = """
SELECT batch_start, word AS words, count(*) AS total
FROM {words}
GROUP BY batch_start, word
"""

# Index documents from totals, keyed by receipt interval and word.
DOCUMENTS_SQL = """
SELECT concat(date_format(batch_start, 'yyyy-MM-dd HH:mm:ss'), '|', coalesce(words, '')) AS doc_id,
       batch_start, words, total
FROM {totals}
"""


def index_batch_writer(
    totals_path: str, write_documents: Callable[[DataFrame, int], None], seconds: int = 5
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: SQL over the micro-batch, its totals added to those stored in
    ``totals_path``, and the touched intervals written as documents."""
    stored = TotalsTable(totals_path, "batch_start timestamp, words string, total long")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        totals = stored.add(spark.sql(BATCH_TOTALS_SQL, words=line_words(batch, seconds)), epoch_id)
        write_documents(spark.sql(DOCUMENTS_SQL, totals=totals), epoch_id)

    return handle


def search_index_writer(resource: str, fmt: str, options: Mapping[str, str] | None = None, id_option: str = "es.mapping.id") -> Callable[[DataFrame, int], None]:
    """Write documents to a search index through its Spark connector, using ``doc_id`` as
    the document id so a rewritten document replaces the earlier one."""

    def write(docs: DataFrame, epoch_id: int) -> None:
        writer = docs.write.format(fmt).option(id_option, "doc_id")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.mode("append").save(resource)

    return write


def start_word_index(
    lines: DataFrame,
    checkpoint: str,
    totals_path: str,
    write_documents: Callable[[DataFrame, int], None],
    seconds: int = 5,
    available_now: bool = True,
) -> StreamingQuery:
    handler = index_batch_writer(totals_path, write_documents, seconds)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{seconds} seconds")
    return writer.start()


def folder_index_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Documents kept as Parquet, one folder per epoch (for tests and local runs); a replayed
    epoch overwrites its own folder."""

    def write(docs: DataFrame, epoch_id: int) -> None:
        docs.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")

    return write


def read_folder_index(spark: SparkSession, path: str) -> DataFrame:
    """The documents a folder index holds: the latest version of each ``doc_id``."""
    docs = spark.read.parquet(path)
    latest = F.max_by(F.struct("batch_start", "words", "total"), F.col("epoch"))
    return docs.groupBy("doc_id").agg(latest.alias("d")).select("d.batch_start", "d.words", "d.total")
