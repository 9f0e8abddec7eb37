"""Plain-text inputs: delimited lines, numeric vector files and whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from memberlens.functions.vectors import numbers_to_array
from memberlens.operators.ranking import index_in_read_order


def parse_delimited(df: DataFrame, line_col: str, schema: str | StructType, sep: str = ",") -> DataFrame:
    """Split a column of delimited lines, trim each field and cast it to a declared schema.

    There are no quoting rules: every separator splits. A field that is empty after
    trimming is null, as are fields missing at the end; a line with more fields than the schema
    is an error.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    fields = F.split(F.col(line_col), "".join("\\" + c for c in sep), -1)
    # As a filter, the check runs whichever columns are read later.
    surplus = F.raise_error(F.concat(F.lit("too many fields: "), F.col(line_col))).cast("boolean")
    checked = df.where(F.when(F.size(fields) > len(struct.fields), surplus).otherwise(True))
    cols = [F.nullif(F.trim(F.get(fields, i)), F.lit("")).cast(f.dataType).alias(f.name) for i, f in enumerate(struct.fields)]
    return checked.select(*cols)


def read_vector_lines(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Read a text file of delimited numbers: empty lines are skipped and every other line
    becomes one row ``(line_index, features array<double>)``, numbered from 0 in file order."""
    lines = spark.read.text(path).where(F.length("value") > 0)
    indexed = index_in_read_order(lines, "line_index")
    return indexed.select("line_index", numbers_to_array("value", sep).alias("features"))


def _empty_file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the zero-length files that ``path`` (a folder, file or glob) names."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(path)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.globStatus(pattern) or []:
        children = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
        names += [c.getPath().getName() for c in children if c.isFile() and c.getLen() == 0]
    return names


def read_whole_files(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """One row per file: ``file_name`` without its folder and the whole ``document``.

    Files are read as binary and decoded, so line breaks are kept exactly as stored. File
    scans plan no work for zero-length files, so those are added from the folder listing
    as empty documents.
    """
    files = spark.read.format("binaryFile").load(path)
    name = F.regexp_extract(F.col("path"), "([^/]+)$", 1)
    docs = files.select(name.alias("file_name"), F.decode(F.col("content"), encoding).alias("document"))
    empty = [(n, "") for n in _empty_file_names(spark, path) if not n.startswith((".", "_"))]
    if not empty:
        return docs
    return docs.unionByName(spark.createDataFrame(empty, "file_name string, document string"))
