"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark import SparkContext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may hold before it is broadcast.
BROADCAST_ROW_LIMIT = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. On a local master with no
    setting a private folder is made and registered, so tests and one-off
    runs work; on a cluster the setting is required, since a machine-local
    folder would vanish with its executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    made = tempfile.mkdtemp(prefix="dassflow-")
    spark.conf.set("spark.checkpoint.dir", made)
    spark.sparkContext.setCheckpointDir(made)
    return made


def fresh_path(spark: SparkSession, job: str) -> str:
    """A new, unused path under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/dassflow/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``limit`` rows.

    The count runs once; beyond the limit the side is returned unmarked and
    the join falls back to a shuffle join, which adaptive execution may still
    turn into a broadcast when runtime statistics allow.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def per_context(builder):
    """Remember what ``builder`` returns for its (hashable) arguments within one Spark context.

    Column expressions built from a specification are plain, unresolved
    expressions; building them once per context instead of once per query
    saves thousands of calls from Python into the JVM.
    """
    built: dict[tuple, object] = {}

    @functools.wraps(builder)
    def cached(*args):
        context = SparkContext._active_spark_context
        if context is None:
            return builder(*args)
        key = (context.applicationId, args)
        if key not in built:
            built[key] = builder(*args)
        return built[key]

    return cached
