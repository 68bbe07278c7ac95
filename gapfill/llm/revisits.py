"""Resolve "not modified" revisits in web archives.

A crawler that gets status 304 stores a revisit without a body. It stands for
the latest earlier full response of the same canonical URL, if that response
has the validators the server confirmed. Headers of the 304 replace stored ones
where HTTP allows it (RFC 9111, section 3.2).

The as-of join sorts slim rows by URL and time into ranges, so that captures
of one URL may spread over many tasks. Each range looks up responses within
itself and takes over the last one of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfill.llm.scratch import Scratch

#: Header fields that a 304 never changes: of the connection, or describing the stored body.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authentication-info", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """A URL without what does not change its resource: scheme, leading "www.",
    default port, fragment, campaign parameters, parameter order, last slash."""
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://|#.*$", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?]*", 0))
    host = F.regexp_replace(host, r"^[^@]*@|^www\d*\.|\.?(:80|:443)?$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")
    query = F.array_sort(F.filter(query, lambda p: (p != "") & ~F.lower(p).rlike(r"^(utm_[a-z]+|gclid|fbclid)(=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    # Of repeated names the last one counts.
    last = F.filter(pairs, lambda e, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda x: x["key"] == e["key"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url_key``, ``outcome``, ``response_id``, ``headers``, ``body``.

    ``captures`` has ``record_id``, ``url``, ``fetched_at``, ``kind``
    ("response" or "revisit"), ``headers`` (a map) and ``body``. The outcome is
    "resolved", "changed" (the response's ETag, or without one its
    Last-Modified, differs from the revisit's) or "missing" (no earlier
    response). Only resolved revisits get headers and a body. Of responses at
    one time the largest id counts. Rows without URL, time or id are left out.
    Other columns are ignored; copies of a record count once.
    """
    scratch = Scratch(captures.sparkSession, "revisits")
    known = captures.where("record_id is not null and url is not null and fetched_at is not null")
    headers = _lower_keys(F.col("headers"))
    full = known.where("kind = 'response'").select("record_id", headers.alias("headers"), "body")
    order = ["url_key", "fetched_at", "is_response", "record_id"]
    slim = known.where("kind in ('response', 'revisit')").select(
        canonical_url(F.col("url")).alias("url_key"),
        "fetched_at",
        (F.col("kind") == "response").alias("is_response"),
        "record_id",
        F.struct(headers["etag"].alias("etag"), headers["last-modified"].alias("modified")).alias("validators"),
    )
    ranged = slim.dropDuplicates(["record_id"]).repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    ranged = scratch.save(ranged, "ranges")

    response = F.when(F.col("is_response"), F.struct("fetched_at", "record_id", "validators"))
    within = Window.partitionBy("url_key", "block").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("url_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("url_key", "block").agg(F.max(response).alias("found"))
    carried = carried.select("url_key", "block", F.last("found", ignorenulls=True).over(before).alias("carried"))
    # A response at the revisit's own time is not earlier; it may end the range before.
    near = ranged.withColumn("near", F.last(response, ignorenulls=True).over(within)).where("not is_response")
    found = near.join(carried, ["url_key", "block"]).withColumn("at", F.coalesce("near", "carried"))

    then, now = F.col("at.validators"), F.col("validators")
    same = F.when(now["etag"].isNotNull(), _opaque(now["etag"]).eqNullSafe(_opaque(then["etag"])))
    same = same.when(now["modified"].isNotNull(), now["modified"].eqNullSafe(then["modified"])).otherwise(True)
    outcome = F.when(F.col("at").isNull(), "missing").when(same, "resolved").otherwise("changed")
    found = found.select("record_id", "url_key", outcome.alias("outcome"), F.col("at.record_id").alias("response_id"))
    found = scratch.save(found, "found")

    stored = full.dropDuplicates(["record_id"]).toDF("response_id", "stored", "body")
    new = known.where("kind = 'revisit'").dropDuplicates(["record_id"]).select("record_id", headers.alias("new"))
    resolved = found.where("outcome = 'resolved'").join(new, "record_id").join(stored, "response_id")
    changes = F.map_filter("new", lambda k, _: ~k.isin(*FIXED_HEADERS))
    kept = F.map_filter("stored", lambda k, _: ~F.map_contains_key(changes, k))
    resolved = resolved.select("record_id", "url_key", "outcome", "response_id", F.map_concat(kept, changes).alias("headers"), "body")
    rest = found.where("outcome <> 'resolved'").select("record_id", "url_key", "outcome", "response_id")
    return resolved.unionByName(rest, allowMissingColumns=True)


def _opaque(etag: Column) -> Column:
    """An entity tag without its weakness mark: 304 answers compare weakly."""
    return F.regexp_replace(F.trim(etag), "^W/", "")
