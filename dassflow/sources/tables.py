"""Read the stored tables of a data folder.

Tables are Parquet, one folder or file per table, named ``<table>.parquet``.
Readers return lazy DataFrames; Catalyst prunes their columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dassflow.specs import DecodeSpec, ScoringSpec, read_specs

SPEC_TABLES = ("scale_items", "score_bands", "codebooks")

# Specifications already read in this process, keyed by application, folder
# and the modification times of the specification tables.
_SPECS: dict[tuple, tuple[ScoringSpec, DecodeSpec]] = {}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "responses")


def response_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "response_lines")


def modification_times(spark: SparkSession, base: str, names) -> tuple[int, ...]:
    """Modification times of the named tables, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(base, name))
        out.append(int(path.getFileSystem(conf).getFileStatus(path).getModificationTime()))
    return tuple(out)


def spec_version(spark: SparkSession, base: str) -> tuple:
    return (spark.sparkContext.applicationId, base.rstrip("/"), modification_times(spark, base, SPEC_TABLES))


def specs(spark: SparkSession, base: str) -> tuple[ScoringSpec, DecodeSpec]:
    """The scoring key and codebooks of ``base``, read once per version of the tables."""
    key = spec_version(spark, base)
    if key not in _SPECS:
        _SPECS[key] = read_specs(spark, base.rstrip("/"))
    return _SPECS[key]
