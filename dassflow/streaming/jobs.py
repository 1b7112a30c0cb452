"""Structured Streaming jobs over a landing folder of response or export files.

Every job reads Parquet files as they land, keeps its progress and state in
a checkpoint folder, and writes results so that a stop and restart at any
point neither loses nor repeats a row:

* stateless scoring appends through the file sink, whose commit log makes
  each batch's files visible exactly once;
* aggregations keep their running state in Spark's state store; each batch
  writes the full result into its own ``batch=<id>`` folder, a replayed batch
  rewrites only its own folder, and readers take the newest committed batch
  (``read_latest``);
* the current-copy job appends each batch in the same way and leaves it to the
  reader to resolve the latest versions (``read_current``);
* export files are whole files, and the file source hands each file to one
  batch only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dassflow.functions.timeparts import utc_month_close, utc_month_start
from dassflow.operators import reports, versions
from dassflow.operators.decoding import decode_demographics, with_age_group
from dassflow.operators.profiles import scale_entries
from dassflow.operators.scoring import score_respondents
from dassflow.sources import exports
from dassflow.sources.files import write_new_table
from dassflow.specs import BACKGROUND_COLUMNS, DecodeSpec, ScoringSpec

# Days a calendar month stays open for late loads after it ends.
MONTH_GRACE_DAYS = 30


def read_landing(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 1_000) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _per_batch(path: str):
    """Write each batch under its own ``batch=<id>`` folder; a replay rewrites only that folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def score_responses_stream(stream: DataFrame, scoring: ScoringSpec, sink: str, checkpoint: str) -> StreamingQuery:
    """Append one scored row per arriving response row."""
    return (
        score_respondents(stream, scoring)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def severity_counts_stream(stream: DataFrame, scoring: ScoringSpec, sink: str, checkpoint: str) -> StreamingQuery:
    """Running rows per scale and band; each batch folder holds the totals so far."""
    counts = (
        score_respondents(stream, scoring)
        .select(F.inline(scale_entries(scoring)))
        .where(F.col("band").isNotNull())
        .groupBy("scale", "band", "band_position")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_per_batch(sink))
        .trigger(availableNow=True)
        .start()
    )


def demographic_reports_stream(
    stream: DataFrame, scoring: ScoringSpec, decode: DecodeSpec, sink: str, checkpoint: str
) -> StreamingQuery:
    """Running counts and means of the eight demographic reports."""
    rows = with_age_group(decode_demographics(score_respondents(stream, scoring), decode), scoring)
    dims = reports.demographic_dimensions(scoring, decode)
    cols = reports.report_columns(scoring, background=False)
    entries = F.array(*[
        F.struct(
            F.lit(d.name).alias("dimension"),
            F.lit(i).alias("dim_order"),
            F.col(d.column).cast("string").alias("category"),
            d.position().alias("position"),
        )
        for i, d in enumerate(dims)
    ])
    agg = (
        rows.select(F.inline(entries), *cols)
        .where(F.col("position").isNotNull())
        .groupBy("dimension", "dim_order", "category", "position")
        .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"avg_{c}") for c in cols])
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.orderBy("dim_order", "position").drop("dim_order")
        ordered.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def current_responses_stream(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep every version of every submission as it arrives, for ``read_current`` to resolve.

    Each batch goes into its own folder, without the copies inside it. The
    stream holds no state, however many submissions there are.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["response_id", "loaded_at"]).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_current(spark: SparkSession, sink: str) -> DataFrame:
    """The current table from the batch folders: the latest version of each id, as the batch job finds it."""
    return versions.current_responses(spark.read.parquet(sink).drop("batch"))


def compact_current(spark: SparkSession, sink: str, target: str) -> DataFrame:
    """Write the resolved current table of ``sink`` as a new table at ``target``.

    The batch folders themselves are left in place.
    """
    write_new_table(read_current(spark, sink), target)
    return spark.read.parquet(target)


def read_latest(spark: SparkSession, sink: str) -> DataFrame:
    """The output of the newest batch folder under ``sink``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(sink)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = [
        int(status.getPath().getName().split("=", 1)[1])
        for status in fs.listStatus(root)
        if status.getPath().getName().startswith("batch=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    ]
    return spark.read.parquet(f"{sink}/batch={max(ids)}")


def export_load_stream(
    stream: DataFrame, sink: str, quarantine: str, checkpoint: str, scoring: ScoringSpec | None = None
) -> StreamingQuery:
    """Parse arriving export files; append valid rows (scored when ``scoring`` is given) and rejects.

    Both outputs of a batch are written under that batch's folder, so a
    replayed batch replaces its own partial output and nothing else.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = exports.classify_lines(batch).cache()
        rows = exports.typed_rows(classified)
        if scoring is not None:
            rows = scored_exports(rows, scoring)
        rows.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        exports.bad_lines(classified).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        classified.unpersist()

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def scored_exports(rows: DataFrame, scoring: ScoringSpec) -> DataFrame:
    """Score parsed export rows: keys, background columns, traits, scores and bands."""
    keep = ("file_name", "line_no", "response_id", "submitted_at", *BACKGROUND_COLUMNS)
    return score_respondents(exports.wide_rows(rows), scoring, keep=keep)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All ``batch=<id>`` folders written under ``path`` as one table."""
    return spark.read.parquet(path).drop("batch")


def monthly_band_counts_stream(
    stream: DataFrame, scoring: ScoringSpec, sink: str, late_sink: str, checkpoint: str
) -> StreamingQuery:
    """Rows per calendar month and band for every month that has closed.

    A row is late when it is loaded after its month has closed; late rows are
    counted in a side output and never enter the counts. Rows are counted per
    month and combination of bands, a few hundred groups a month, so the state
    stays small without a watermark and no row is dropped for the order in
    which its file arrives. A month appears in the output of the batch that
    first sees a row loaded after its close, and in each one after that.
    """
    close_at = utc_month_close(F.col("submitted_at"), MONTH_GRACE_DAYS)
    bands = F.transform(scale_entries(scoring), lambda s: F.struct(s["scale"], s["band"], s["band_position"]))
    counted = (
        score_respondents(stream, scoring)
        .groupBy(
            utc_month_start(F.col("submitted_at")).alias("month_start"),
            close_at.alias("close_at"),
            F.coalesce(F.col("loaded_at") > close_at, F.lit(False)).alias("late"),
            bands.alias("bands"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("last_loaded"))
    )

    def write(groups: DataFrame, batch_id: int) -> None:
        groups = groups.persist()
        clock = groups.agg(F.max("last_loaded")).first()[0]
        closed = groups.where(~F.col("late") & (F.col("close_at") < F.lit(clock)))
        months = (
            closed.select("month_start", "n", F.inline("bands").alias("scale", "band", "band_position"))
            .where("band is not null")
            .groupBy("month_start", "scale", "band", "band_position")
            .agg(F.sum("n").alias("n"))
        )
        months.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        late = groups.agg(F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).alias("late_rows"))
        late.write.mode("overwrite").parquet(f"{late_sink}/batch={batch_id}")
        groups.unpersist()

    return (
        counted.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def run_all(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to drain their input."""
    for q in queries:
        q.awaitTermination()

