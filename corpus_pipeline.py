"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that its predecessor kept. Its result is written to Parquet and
read again, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.language import identify_language, train_language_model
from memberlens.llm.near_duplicates import keep_one_of_each_group
from memberlens.llm.packing import pack_pieces, token_pieces
from memberlens.llm.pseudonyms import pseudonymize
from memberlens.llm.queries import pseudonym_key, read_vocabulary
from memberlens.llm.repeated_lines import drop_repeated_lines
from memberlens.session import scratch_path
from memberlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, whose language can't be told; with no labels to learn
    languages from, all others stay too."""
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Only a text without a letter scores 0; "und" may also be a label that the model has learned.
    return identify_language(docs, model, lang_col="_lang", score_col="_score").where("_score > 0").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that 10 documents or more have; a document of nothing else stays, without text."""
    return drop_repeated_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonymize(docs, pseudonym_key()).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign their pieces to training sequences."""
    return pack_pieces(token_pieces(docs, read_vocabulary(spark)))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
