"""Resolve "not modified" captures of web pages to the response they refer to.

A crawler that is told 304 Not Modified stores a revisit record without a body. It
stands for the latest earlier full response of the same canonical URL, provided
that their validators agree. The revisit's headers then update the stored ones, as
HTTP caching allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.sources.tables import materialize

#: Header fields that a 304 response must not change in the stored response.
KEPT_HEADERS = (
    "connection content-encoding content-length content-range content-type keep-alive "
    "proxy-authenticate proxy-authorization te trailer transfer-encoding upgrade"
).split()


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, user, default port and fragment, with a lower-case
    host and sorted query arguments; null when it has no host."""
    part = lambda k: F.regexp_extract(url, r"(?is)^\s*(?:https?:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::(?:80|443)?(?=[/?#]|$))?(:\d+)?([^?#]*)(?:\?([^#]*))?", k)
    query = F.array_join(F.array_sort(F.filter(F.split(part(4), "&"), lambda pair: pair != "")), "&")
    path = F.when(part(3) == "", "/").otherwise(part(3))
    return F.when(part(1) != "", F.concat(F.lower(part(1)), part(2), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _lower_keys(headers: Column) -> Column:
    """``headers`` with lower-case names; of names that differ in case the last wins."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda name: F.element_at(F.filter(pairs, lambda e: e["key"] == name), -1)["value"]))


def validators_agree(revisit: Column, response: Column) -> Column:
    """Compare the strongest validator that the revisit has: ETag, then
    Last-Modified, then the payload digest. Null when it has none."""
    etag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    same = lambda a, b: F.coalesce(a == b, F.lit(False))
    return (
        F.when(revisit["etag"].isNotNull(), same(etag(revisit), etag(response)))
        .when(revisit["last-modified"].isNotNull(), same(revisit["last-modified"], response["last-modified"]))
        .when(revisit["warc-payload-digest"].isNotNull(), same(revisit["warc-payload-digest"], response["warc-payload-digest"]))
    )


def merged_headers(response: Column, revisit: Column) -> Column:
    """The response's headers, updated with those of the revisit that may change."""
    updates = F.map_filter(revisit, lambda name, _: ~name.isin(KEPT_HEADERS))
    return F.map_concat(F.map_filter(response, lambda name, _: ~F.map_contains_key(updates, name)), updates)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """(record_id, url, fetched_at, response_id, outcome, headers) for every capture.

    ``captures`` has record_id, url, fetched_at, is_revisit and a map ``headers``;
    other columns are ignored. ``outcome`` is

    * ``response`` for a full response, which refers to itself,
    * ``resolved`` when a validator agrees with the latest earlier response,
    * ``unverified`` when the revisit has no validator to check,
    * ``changed`` when the validator differs,
    * ``missing`` without an earlier response, a usable URL or a time.

    Only the first three have a response_id. Responses of the same moment count as
    earlier, the one with the largest record_id last. A capture with null in
    ``is_revisit`` is a full response. Repeated rows are each resolved.

    Captures are ordered over ranges of URL and time, so one URL with a great share
    of all captures is spread over many tasks; each range passes on its last response.
    """
    headers = F.coalesce(_lower_keys(F.col("headers")), F.create_map().cast("map<string,string>"))
    revisit = F.coalesce(F.col("is_revisit"), F.lit(False))
    rows = captures.select("record_id", "url", "fetched_at", revisit.alias("is_revisit"), headers.alias("headers"), canonical_url(F.col("url")).alias("page"))
    usable = F.col("page").isNotNull() & F.col("fetched_at").isNotNull()
    order = ["fetched_at", "is_revisit", "record_id"]
    ranged = materialize(rows.where(usable).repartitionByRange("page", *order).withColumn("range", F.spark_partition_id()), "captures")

    full = F.when(~F.col("is_revisit"), F.struct("record_id", "headers"))
    inside = Window.partitionBy("page", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    last = ranged.where(~F.col("is_revisit")).groupBy("page", "range").agg(F.max_by(F.struct("record_id", "headers"), F.struct("fetched_at", "record_id")).alias("last"))
    ranges = ranged.select("page", "range").distinct().join(last, ["page", "range"], "left")
    earlier = Window.partitionBy("page").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("page", "range", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = ranged.join(carried, ["page", "range"]).withColumn("found", F.coalesce(F.last(full, ignorenulls=True).over(inside), F.col("carried")))

    agree = validators_agree(F.col("headers"), F.col("found.headers"))
    outcome = (
        F.when(~F.col("is_revisit"), "response").when(F.col("found").isNull(), "missing").when(agree.isNull(), "unverified").when(agree, "resolved").otherwise("changed")
    )
    refers = F.col("outcome").isin("response", "resolved", "unverified")
    resolved = found.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", F.when(refers, F.col("found.record_id")).alias("response_id"), "outcome",
        F.when(refers & F.col("is_revisit"), merged_headers(F.col("found.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
    )
    rest = rows.where(~usable).select(
        "record_id", "url", "fetched_at", F.when(~F.col("is_revisit"), F.col("record_id")).alias("response_id"),
        F.when(F.col("is_revisit"), "missing").otherwise("response").alias("outcome"), "headers",
    )
    return resolved.unionByName(rest)
