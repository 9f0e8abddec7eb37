"""The site's tables as stored: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Selections and filters applied later are pushed into the Parquet scan by Catalyst,
    so callers select only the columns they use.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
