"""CSV exports: read with a header and a declared schema, write one file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schema of the payments CSV export. The month stays text: inference would read
# '2015-07' as a timestamp and break the text comparisons the reports rely on.
PAYMENTS_SCHEMA = "pnum BIGINT, p_month STRING, paid DOUBLE"


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """Read CSV files with a declared schema; empty fields become null.

    A declared schema avoids the extra inference pass over the whole input and keeps
    column types stable from one export to the next.
    """
    return (
        spark.read.option("header", str(header).lower())
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """The payments export (pnum, p_month, paid) with the month kept as text."""
    return read_csv(spark, path, PAYMENTS_SCHEMA)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as CSV with a header line; an existing path is an error and stays as it is.

    ``single_file`` merges the output into one part file. One task then writes all rows (what
    makes them still runs in parallel), so it is meant for extracts that a person or another tool opens; leave it
    off for large outputs.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").option("header", "true").csv(path)
