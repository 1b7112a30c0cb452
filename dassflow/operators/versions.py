"""Versions of a submission: current copy, revision audit, merge of exports.

A submission id can be loaded several times: identical re-sends and
revisions with a later ``loaded_at``. The current copy is found without a
window over the wide rows: a narrow aggregate picks the latest ``loaded_at``
per id (partially aggregated map-side, so a hot id costs no more than a cold
one), and the wide rows are joined back on ``(response_id, loaded_at)``.
Identical copies of a version collapse in the tasks that read them, before the
shuffle, so they never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dassflow.functions.timeparts import utc_text
from dassflow.runtime import per_context

# Row layout shared by the current copy, exports and the merged table.
LIST_COLUMNS = {
    "answers": "A",
    "shown_at": "I",
    "elapsed_ms": "E",
}
ITEM_COUNT = 42
TIPI_COUNT = 10
TAIL_COLUMNS = (
    "country", "source", "introelapse", "testelapse", "surveyelapse",
    "education", "urban", "gender", "engnat", "age", "screensize",
    "uniquenetworklocation", "hand", "religion", "orientation", "race",
    "voted", "married", "familysize", "major", "client_version",
)


def wide_columns() -> list[str]:
    """The stored wide columns from ``Q1A`` to ``client_version``, in stored order."""
    cols = []
    for j in range(1, ITEM_COUNT + 1):
        cols += [f"Q{j}A", f"Q{j}I", f"Q{j}E"]
    cols += [f"TIPI{j}" for j in range(1, TIPI_COUNT + 1)]
    return cols + list(TAIL_COLUMNS)


@per_context
def as_lists() -> list[Column]:
    """Pack the wide item columns into ``answers``, ``shown_at``, ``elapsed_ms`` and ``tipi``."""
    out = [
        F.array(*[F.col(f"Q{j}{suffix}") for j in range(1, ITEM_COUNT + 1)]).alias(name)
        for name, suffix in LIST_COLUMNS.items()
    ]
    out.append(F.array(*[F.col(f"TIPI{j}") for j in range(1, TIPI_COUNT + 1)]).alias("tipi"))
    return out + [F.col(c) for c in TAIL_COLUMNS]


def latest_versions(responses: DataFrame) -> DataFrame:
    """Per id: the latest ``loaded_at`` and the number of distinct load times."""
    return (
        responses.select("response_id", "loaded_at")
        .distinct()
        .groupBy("response_id")
        .agg(F.max("loaded_at").alias("latest"), F.count(F.lit(1)).alias("versions"))
    )


def without_copies(rows: DataFrame) -> DataFrame:
    """One row for each version; rows with equal id and load time are copies, and collapse before the shuffle.

    A row is kept as one value, as each value kept on its own is sent with a flag.
    """
    keys = ("response_id", "loaded_at")
    versions = rows.groupBy(*keys).agg(F.first(F.struct(*(c for c in rows.columns if c not in keys))).alias("row"))
    return versions.select(*keys, "row.*")


def latest_of_each(rows: DataFrame) -> DataFrame:
    """The latest loaded of each id's ``rows``, for narrow rows.

    Tasks keep one row for each id before the shuffle, so copies never travel
    and a hot id costs no more than a cold one.
    """
    others = [c for c in rows.columns if c != "response_id"]
    latest = rows.groupBy("response_id").agg(F.max_by(F.struct(*others), "loaded_at").alias("row"))
    return latest.select(*("response_id" if c == "response_id" else f"row.{c}" for c in rows.columns))


def current_responses(responses: DataFrame) -> DataFrame:
    """One row per submission id: its latest loaded version, as lists, with ``versions``.

    Rows are packed into lists and copies collapse before the shuffle; the join
    with the narrow per-id aggregate then reuses their partitioning.
    """
    latest = latest_versions(responses).withColumnRenamed("latest", "loaded_at")
    packed = responses.select("response_id", "submitted_at", "loaded_at", *as_lists())
    return without_copies(packed).join(latest, ["response_id", "loaded_at"]).select(*packed.columns, "versions")


def _text(c: Column, dtype: str) -> Column:
    return utc_text(c) if dtype == "timestamp" else c.cast("string")


def revision_diffs(responses: DataFrame) -> DataFrame:
    """Changed fields between consecutive versions of every revised submission.

    Only ids with more than one load time take part (a semi join on the
    narrow version counts), and copies collapse before the shuffle. Versions are
    paired as whole rows, one for each nightly load at most, and only the
    fields that differ become rows of their own.
    """
    revised = latest_versions(responses).where(F.col("versions") > 1).select("response_id")
    fields = ["submitted_at"] + wide_columns()
    types = dict(responses.dtypes)
    texts = _texts(tuple((c, types[c]) for c in fields))
    rows = without_copies(responses.join(revised, "response_id", "left_semi")).select("response_id", "loaded_at", texts.alias("new"))
    w = Window.partitionBy("response_id").orderBy("loaded_at")
    paired = rows.select("response_id", F.lag("loaded_at").over(w).alias("from_loaded_at"), F.col("loaded_at").alias("to_loaded_at"), F.lag("new").over(w).alias("old"), "new")
    cells = F.arrays_zip(F.array(*map(F.lit, fields)).alias("column"), F.col("old").alias("old_value"), F.col("new").alias("new_value"))
    changed = F.filter(cells, lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"]))
    return paired.where("from_loaded_at is not null").select("response_id", "from_loaded_at", "to_loaded_at", F.inline(changed))


@per_context
def _texts(typed_fields: tuple[tuple[str, str], ...]) -> Column:
    """All fields as text, in order."""
    return F.array(*[_text(F.col(c), dtype) for c, dtype in typed_fields])


def merge_exports(current: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per id of either side; an id's latest export row beats the working copy.

    ``current`` has one row per id (see ``current_responses``); ``exports``
    holds parsed export rows with ``file_name`` and ``line_no``. The latest
    export row per id is found with a narrow aggregate and joined back on
    ``(response_id, file_name, line_no)``.
    """
    cols = ["response_id", "submitted_at", "answers", "shown_at", "elapsed_ms", "tipi", *TAIL_COLUMNS]
    last = (
        exports.groupBy("response_id")
        .agg(F.max(F.struct("file_name", "line_no")).alias("last"))
        .select("response_id", F.col("last.file_name").alias("file_name"), F.col("last.line_no").alias("line_no"))
    )
    newest = exports.join(last, ["response_id", "file_name", "line_no"]).select(*cols, F.lit("export").alias("origin"))
    kept = current.join(last.select("response_id"), "response_id", "left_anti").select(
        *cols, F.lit("responses").alias("origin")
    )
    return newest.unionByName(kept)
