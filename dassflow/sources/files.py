"""Write tables safely and read delimited text with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dassflow.runtime import path_exists


# Stands for NULL while reading, so that a quoted empty field stays an empty string.
NOT_IN_TEXT = "\x00"


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``; refuse when the path already exists."""
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"refusing to overwrite {path}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sep: str = "\t",
    header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited text; bare empty fields are NULL, quoted ones empty strings, and malformed values fail the read.

    Fields holding the separator, quotes or line breaks are double-quoted, as
    ``write_delimited`` writes them; white space is kept exactly. Fields with
    line breaks need ``multi_line``, which reads each file in one task. Without it
    large files are split, and lines of separators and white space alone are skipped. With a schema
    no inference pass runs over the data. Without one, types are inferred as
    the original analysis did.
    """
    reader = (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("mode", "FAILFAST")
        .option("nullValue", NOT_IN_TEXT)
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write ``df`` as delimited text with a header; refuse an existing path.

    NULL is written as an empty field; a field holding the separator, a quote
    or a line break is double-quoted, so every string reads back exactly.
    """
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"refusing to overwrite {path}")
    (
        df.write.mode("errorifexists")
        .option("sep", sep)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
