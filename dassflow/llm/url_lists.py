"""Judge captured pages by the URL lists that held when they were fetched.

``page_verdicts`` takes entries that name a host or a part of its paths, with
the dates between which they hold, and says which of them cover a page and
whether it is allowed or blocked. ``listed_captures`` takes a log of changes to
lists of domains.

In the log, dated additions and removals become validity intervals. Every distinct host
gets the intervals of itself and its parent domains, and each capture takes
those that were active at its fetch time: an as-of join that never looks at a
later state of a list. Only built-in Spark functions are used.

An entry holds from its date on, until the same list next dates the same
domain; of entries with equal dates a removal wins. Entries with a null
domain, list or date are ignored. A capture without a readable host or a fetch
time is on no list. Repeated captures are all returned, with equal results.
Without entries no capture is listed; without captures there are no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dassflow.llm.decontaminate import lower_ascii
from dassflow.runtime import fresh_path, small_side

# What page_verdicts returns, for DuckDB.
PAGE_VERDICTS_SQL = r"""
WITH authority AS (
    SELECT capture_id, fetched_at, regexp_extract(url, '^.*?://([^/?#]*)', 1, 's') AS named,
        regexp_extract(url, '^.*?://[^/?#]*(/[^?#]*)', 1, 's') AS path
    FROM page_captures
), pages AS (
    SELECT capture_id, fetched_at, path, translate(regexp_replace(regexp_replace(regexp_replace(named, '^.*@', '', 's'), ':.*$', '', 's'), '\.$', ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM authority
), entries AS (
    SELECT entry_id, list, listed_from, listed_until, regexp_replace(entry, '/$', '') AS entry FROM url_list_entries
), split_entries AS (
    SELECT *, translate(regexp_extract(entry, '^[^/]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS domain,
        regexp_extract(entry, '^[^/]*(/.*)$', 1, 's') AS part
    FROM entries
)
SELECT capture_id,
    CASE WHEN host != '' AND fetched_at IS NOT NULL THEN coalesce(list_sort(list(DISTINCT entry_id) FILTER (entry_id IS NOT NULL)), []) END AS entry_ids,
    CASE WHEN host != '' AND fetched_at IS NOT NULL THEN
        CASE WHEN coalesce(bool_or(list = 'allow'), false) THEN 'allow' WHEN coalesce(bool_or(list = 'block'), false) THEN 'block' ELSE 'none' END
    END AS verdict
FROM pages LEFT JOIN split_entries
    ON domain != '' AND (host = domain OR ends_with(host, '.' || domain))
    AND (part = '' OR path = part OR starts_with(path, part || '/'))
    AND listed_from <= fetched_at AND (listed_until IS NULL OR fetched_at < listed_until)
GROUP BY capture_id, host, fetched_at
"""


def host_of(url: Column) -> Column:
    """The lower-case host name of a URL, without port, credentials and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?:[:/?#]|$)", 1)
    return F.when(host != "", host)


def domains_of(host: Column) -> Column:
    """The host and its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals [``since``, ``until``) in which a domain is on a list, from entries (domain, list, dated_at, listed)."""
    known = entries.select(F.lower("domain").alias("domain"), "list", "dated_at", F.coalesce("listed", F.lit(True)).alias("listed")).dropna()
    one_state = known.groupBy("domain", "list", "dated_at").agg(F.min("listed").alias("listed"))
    by_list = Window.partitionBy("domain", "list").orderBy("dated_at")
    until = F.lead("dated_at").over(by_list)
    return one_state.select("domain", "list", "listed", F.col("dated_at").alias("since"), until.alias("until")).where("listed").drop("listed")


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``lists`` to ``captures`` (url, fetched_at and any others): the sorted lists active at fetch time."""
    host = "_host"
    while host in captures.columns:
        host += "_"
    captures = captures.withColumn(host, host_of(F.col("url")))
    hosts = captures.select(F.col(host).alias("host")).distinct().dropna()
    reached = hosts.select("host", F.explode(domains_of(F.col("host"))).alias("domain"))
    intervals = reached.join(small_side(validity(entries)), "domain").groupBy("host").agg(F.collect_set(F.struct("list", "since", "until")).alias("intervals"))
    intervals = small_side(intervals)
    at = F.col("fetched_at")
    active = F.filter("intervals", lambda i: (i["since"] <= at) & (i["until"].isNull() | (at < i["until"])))
    lists = F.array_sort(F.array_distinct(F.transform(active, lambda i: i["list"])))
    joined = captures.join(intervals, captures[host] == intervals.host, "left")
    kept = [captures[name] for name in captures.columns if name not in (host, "lists")]
    return joined.select(*kept, F.coalesce(lists, F.array().cast("array<string>")).alias("lists"))


def page_of(url: Column) -> Column:
    """Host (A-Z lowered) and path of a URL; null if it names no host."""
    named = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    host = lower_ascii(F.regexp_replace(F.regexp_replace(named, r"(?s)^.*@|:.*$", ""), r"\.\z", ""))
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(/[^?#]*)", 1)
    return F.when(host != "", F.struct(host.alias("host"), path.alias("path")))


def beginnings_of(path: Column, most: int) -> Column:
    """The path and what stands before each of its slashes, up to ``most`` slashes deep."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(most + 1))), lambda k: F.array_join(F.slice(parts, 1, k), "/"))


def page_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``entry_ids`` and ``verdict`` to ``captures`` (url, fetched_at and any others).

    ``entries`` have ``entry_id``, ``list``, ``entry`` (a host, or a host and a
    path; a final slash doesn't count), ``listed_from`` and ``listed_until``
    (null: no end). An entry covers its host and all subdomains, and its path and
    all below it. ``entry_ids`` are those that cover the page and held when it
    was fetched, in ascending order. One on the list "allow" makes the verdict
    ``allow``, else one on "block" makes it ``block``; otherwise it is ``none``.
    Both are null for a capture without a host or a fetch time. Repeated
    captures are all returned. Entries with a null id, host or first date are ignored.

    Every distinct page is looked up once, by the domains and beginnings of paths
    that an entry might name; captures then take their page's entries by date.
    """
    spark = captures.sparkSession
    page = "_page"
    while page in captures.columns:
        page += "_"
    entry = F.regexp_replace("entry", r"/\z", "")
    known = entries.select(
        lower_ascii(F.substring_index(entry, "/", 1)).alias("domain"),
        F.regexp_extract(entry, r"(?s)^[^/]*(/.*)", 1).alias("beginning"),
        F.struct("entry_id", "list", F.col("listed_from").alias("since"), F.col("listed_until").alias("until")).alias("entry"),
    ).where("domain != '' and entry.entry_id is not null and entry.since is not null")
    entries_path = fresh_path(spark, "url-entries")
    known.groupBy("domain", "beginning").agg(F.collect_set("entry").alias("entries")).write.parquet(entries_path)
    known = spark.read.parquet(entries_path)
    deepest = known.agg(F.max(F.size(F.split("beginning", "/")) - 1)).first()[0] or 0

    captures = captures.withColumn(page, page_of(F.col("url")))
    pages = captures.select(F.col(page).alias("page")).distinct().dropna()
    named = pages.select("page", F.explode(domains_of(F.col("page.host"))).alias("domain"))
    named = named.select("page", "domain", F.explode(beginnings_of(F.col("page.path"), deepest)).alias("beginning"))
    covered_path = fresh_path(spark, "covered-pages")
    covered = named.join(small_side(known), ["domain", "beginning"]).groupBy("page").agg(F.flatten(F.collect_list("entries")).alias("entries"))
    covered.write.parquet(covered_path)
    covered = small_side(spark.read.parquet(covered_path))

    at = captures["fetched_at"]
    held = F.filter(covered["entries"], lambda e: (e["since"] <= at) & (e["until"].isNull() | (at < e["until"])))
    held = F.coalesce(held, F.array())
    on = lambda name: F.exists(held, lambda e: e["list"].eqNullSafe(F.lit(name)))
    judged = captures[page].isNotNull() & at.isNotNull()
    kept = [captures[name] for name in captures.columns if name not in (page, "entry_ids", "verdict")]
    return captures.join(covered, captures[page] == covered["page"], "left").select(
        *kept,
        F.when(judged, F.array_sort(F.array_distinct(F.transform(held, lambda e: e["entry_id"])))).alias("entry_ids"),
        F.when(judged, F.when(on("allow"), "allow").when(on("block"), "block").otherwise("none")).alias("verdict"),
    )
