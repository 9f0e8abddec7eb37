"""The corpus operators applied to the stored tables, with production parameters.

Each function takes a session and the folder of the tables and returns one row per document,
page, piece or hit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm import warc
from memberlens.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from memberlens.llm.language import identify_language, train_language_model
from memberlens.llm.main_text import extract_main_text
from memberlens.llm.near_duplicates import near_duplicate_groups
from memberlens.llm.packing import pack_pieces, token_pieces
from memberlens.llm.pseudonyms import pseudonymize
from memberlens.llm.quality import judge_quality
from memberlens.llm.repeated_lines import drop_repeated_lines
from memberlens.llm.source_mix import mix_sources
from memberlens.llm.vector_search import top_k_search
from memberlens.llm.whitening import fit_whitening, usable
from memberlens.operators.ranking import row_index
from memberlens.session import scratch_path
from memberlens.sources.tables import read_table


def read_vocabulary(spark: SparkSession) -> dict[bytes, int]:
    """The byte-level vocabulary that documents are tokenized with."""
    return read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def pseudonym_key() -> bytes:
    """The secret key for pseudonyms, from ``PSEUDONYM_KEY``; without it a fixed one, whose
    pseudonyms anyone can reverse."""
    return os.environ.get("PSEUDONYM_KEY", "not secret").encode()[:64]


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth one, by inner product of 10-bit components."""
    vectors = read_table(spark, sf_dir, "embeddings")
    exact = F.col("embedding").cast("array<double>")
    finite = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(finite).select("vec_id", F.transform(exact, lambda x: F.floor(x * 1024)).alias("embedding"))
    return top_k_search(whole, F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, repeated ones as revisits, and list what the archives hold."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    marked = warc.mark_revisits(pages, "page_id", "html")
    records = marked.select(
        urn("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"), F.when(F.col("refers_to").isNotNull(), urn("refers_to")).alias("refers_to")
    )
    path = scratch_path(spark, "archives")
    warc.write_archives(records, path, date="2016-01-01T00:00:00Z")
    number = lambda c: F.nullif(F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1), F.lit("")).cast("long")
    found = warc.read_archives(spark, path)
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), F.col("uri").alias("url"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents with checksums of their ids and of the text decoded from them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ranks = read_vocabulary(spark)
    decoded = decode_ids(encode_texts(docs, ranks).drop("text"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates that it belongs to."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_main_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses as shared by 10 documents or more, and what is left."""
    kept = drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes all quality rules."""
    return judge_quality(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, from a model that never saw a quarter of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = train_language_model(docs.where(part != 2))
    named = identify_language(docs.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "text"), model)
    return named.select("doc_id", "held_out", "lang_pred", "score")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, tokenized and packed into training sequences of 1024 ids."""
    return pack_pieces(token_pieces(read_table(spark, sf_dir, "documents"), read_vocabulary(spark)))


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonymize(read_table(spark, sf_dir, "documents").select("doc_id", "text"), pseudonym_key())


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, sources weighing 1, 2 and 3 in turn.
    A longer document is a little likelier to be drawn, so that scraps don't crowd the mix."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    path = scratch_path(spark, "document-sizes")
    read_table(spark, sf_dir, "documents").select("doc_id", "source", F.xxhash64("doc_id", "text").alias("row"), words.alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)
    numbered = row_index(sizes.select("source").distinct(), [F.col("source").asc_nulls_last()], "n")
    mix = mix_sources(sizes, numbered.select("source", (F.col("n") % 3 + 1).alias("weight")), row_col="row", preference=F.log2(F.col("size") + 1))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every usable vector, taken in steps of 1/64."""
    vectors = read_table(spark, sf_dir, "embeddings")
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 64) + 1_000_000)
    whole = vectors.where(usable("embedding")).select("vec_id", steps.alias("vector"))
    model = fit_whitening(whole, "vector", components=32)
    sums = F.lit(model.sums.tolist()).cast("array<long>")
    apart = F.zip_with("vector", sums, lambda x, s: (x * model.n - s) * (x * model.n - s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b)
    found = model.apply(whole.withColumn("deviation", deviation), "vector")
    rows = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("at"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(model.identity_error).alias("identity_error")
    )
