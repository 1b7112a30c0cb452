"""Clean a table of documents and encode what is left.

Each stage takes the session, the documents that are left and the folder of
the stored tables, and returns the documents that go on; the last returns
token ids. Stages are written and read again, so that a lost executor costs
part of one stage. Copies and benchmark passages are removed row by row, also
where ids are repeated or missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dassflow.llm import queries
from dassflow.llm.bpe import byte_bpe
from dassflow.llm.decontaminate import contamination
from dassflow.llm.language import UNKNOWN, language_of
from dassflow.llm.simhash import near_duplicates
from dassflow.runtime import fresh_path
from dassflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without text in a learned language; if none could be learned, those without a letter."""
    model = queries.language_model(spark, base)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(model)(F.col("text"))["lang"] != UNKNOWN)


def not_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return docs.where(queries.toxicity_function(spark, base)(F.col("text")) < queries.TOXIC_FROM)


def with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` for every row, written so that it stays the same."""
    path = fresh_path(spark, "pipeline-rows")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of every near-duplicate component: that with the least id, if any has one."""
    rows = with_row_key(spark, docs)
    found = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"), queries.SIMHASH_WORDS, queries.SIMHASH_RADIUS)
    named = found.select(F.col("doc_id").alias("row_key"), "component_id").join(rows.select("row_key", "doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = named.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return rows.join(kept, "row_key", "left_semi").drop("row_key")


def not_in_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = with_row_key(spark, docs)
    found = contamination(rows.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, base, "benchmark"), queries.WINDOW_WORDS)
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").drop("row_key")


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document."""
    encode, _ = byte_bpe(spark, queries.tokenizer_path("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", encode(F.col("text")).alias("ids"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("decontamination", not_in_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"pipeline-{name}")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
