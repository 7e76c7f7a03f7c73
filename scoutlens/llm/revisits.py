"""Give web-archive revisits ("304 Not Modified") the content they stand for.

A revisit stores no page, only headers: the server said that an earlier capture
still holds. Each revisit is joined as of its time with the latest earlier full
response of the same canonical URL. The two belong together if their validators
agree: the entity tags where both have one, else the modification times. The
result carries the earlier content, with the headers that a revisit may renew
taken from it and all others kept.

Captures are dealt by ranges of URL and time, so those of one very busy URL are
spread over many tasks. Within a range the latest full response comes from a
window; across ranges it is carried over from one row per URL and range. Only
ids and times are sorted; content moves once, in the last join.

``captures`` has record_id, url, captured_at, status, headers (a map) and body.
Captures with a NULL URL, id or time resolve nothing and are reported as
``no_response``; headers may be NULL. Of equal times the larger id is later.
Rows repeated in full count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutlens.session import checkpoint_dir

NOT_MODIFIED = 304
FULL = (200, 203)
#: Headers that describe the stored content or one connection; a revisit can't renew them.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-connection",
    "set-cookie",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Small letters in scheme and host, no fragment, default port or empty query, query fields in order."""
    parts = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
    scheme, host = (F.lower(F.regexp_extract(url, parts, k)) for k in (1, 2))
    path, query = (F.regexp_extract(url, parts, k) for k in (3, 4))
    host = F.when(scheme == "http", F.regexp_replace(host, ":80$", "")).otherwise(
        F.when(scheme == "https", F.regexp_replace(host, ":443$", "")).otherwise(host)
    )
    fields = F.array_join(F.array_sort(F.split(query, "&")), "&")
    whole = F.concat(scheme, F.lit("://"), host, F.when(path == "", "/").otherwise(path))
    whole = F.when(query == "", whole).otherwise(F.concat(whole, F.lit("?"), fields))
    return F.when(scheme == "", F.trim(url)).otherwise(whole)


def small_names(headers: Column) -> Column:
    """Headers with names in small letters; of several that differ in case only, the last by name."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    lowered = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(lowered, lambda e, i: ~F.exists(F.slice(lowered, i + 2, F.size(lowered)), lambda o: o["key"] == e["key"]))
    return F.map_from_entries(last)


def latest_full(captures: DataFrame) -> DataFrame:
    """record_id of each revisit and ``source_id`` of the latest earlier full response of its URL."""
    checkpoint_dir(captures.sparkSession)
    known = captures.where("record_id is not null and url is not null and captured_at is not null")
    slim = known.where(F.col("status").isin(*FULL, NOT_MODIFIED)).select(
        canonical_url(F.col("url")).alias("page"),
        F.struct("captured_at", "record_id").alias("moment"),
        F.col("status").isin(*FULL).alias("full"),
    )
    ranged = slim.distinct().repartitionByRange("page", "moment").withColumn("range", F.spark_partition_id()).checkpoint()
    full = F.when(F.col("full"), F.col("moment"))
    here = Window.partitionBy("page", "range").orderBy("moment").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("page", "range").agg(F.max(full).alias("last"))
    carried = carried.select("page", "range", F.max("last").over(before).alias("carried"))
    return (
        ranged.withColumn("latest", F.max(full).over(here))
        .where(~F.col("full"))
        .join(carried, ["page", "range"])
        .select("moment.record_id", F.coalesce("latest", "carried")["record_id"].alias("source_id"))
    )


def _agree(revisit: Column, source: Column) -> Column:
    """Whether validators agree; a weak entity tag equals the strong one, and none at all rule nothing out."""
    tags = [F.regexp_replace(h["etag"], "^W/", "") for h in (revisit, source)]
    times = [h["last-modified"] for h in (revisit, source)]
    return F.coalesce(tags[0] == tags[1], times[0] == times[1], F.lit(True))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, outcome, source_id, headers and body.

    ``outcome`` is ``resolved``, ``changed`` (validators differ) or
    ``no_response`` (nothing earlier); only resolved revisits have a body.
    """
    revisits = (
        captures.where(F.col("status") == NOT_MODIFIED)
        .select("record_id", "url", "captured_at", F.map_entries(small_names(F.col("headers"))).alias("entries"))
        .distinct()
        .withColumn("own", F.map_from_entries("entries"))
    )
    sources = (
        captures.where(F.col("status").isin(*FULL))
        .select(F.col("record_id").alias("source_id"), small_names(F.col("headers")).alias("stored"), "body")
        .dropDuplicates(["source_id"])
    )
    joined = revisits.join(latest_full(captures), "record_id", "left").join(sources, "source_id", "left")
    outcome = (
        F.when(F.col("source_id").isNull(), "no_response")
        .when(_agree(F.col("own"), F.col("stored")), "resolved")
        .otherwise("changed")
    )
    renewed = F.map_filter("own", lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.map_contains_key(renewed, name))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "outcome",
        "source_id",
        F.when(resolved, F.map_concat(kept, renewed)).otherwise(F.col("own")).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"),
    )
