"""Resolving "not modified" web captures to the response they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Query parameters that only track a visit.
TRACKING = r"(utm_[a-z]+|gclid|fbclid|sessionid|phpsessid|jsessionid)"
#: Headers of a 304 response that never replace stored ones: they describe its own message or connection.
KEPT_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """One spelling for all addresses of a page.

    Lower-case scheme and host without ``www.`` and default port, no fragment,
    no trailing slash, query parameters in order and without tracking ones.
    ``http`` and ``https`` are one. Text that is no URL is only trimmed.
    """
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?(?:[wW]{3}\.)?([^/?]*)", 1))
    host = F.regexp_replace(host, r":(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(url, r"^[^:/?]+://[^/?]*([^?]*)", 1), "/+$", "")
    query = F.filter(F.split(F.regexp_extract(url, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(f"^{TRACKING}(=|$)"))
    query = F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise("")
    return F.when(host == "", url).otherwise(F.concat(host, path, query))


def resolve_revisits(records: DataFrame, chunk_seconds: int = 30 * 86400) -> DataFrame:
    """One row for every revisit of ``records``: the response it repeats and the headers that hold for it.

    ``records`` has ``record_id, url, fetched_at, status`` (200 for a full
    response, 304 for a revisit; others are ignored) and ``headers``
    (a map with names in lower case). Returned are ``record_id, url`` (in its
    canonical form), ``fetched_at, response_id, response_at, headers`` and
    ``outcome``:

    * ``resolved``: ``response_id`` is the latest earlier full response of the
      URL, and no validator speaks against it;
    * ``changed``: its ETag (weakly compared) or, where one of the two has no
      ETag, its Last-Modified differs from the revisit's;
    * ``missing``: there is no earlier full response, or the revisit has no URL or time.

    A resolved revisit has the response's headers, updated by its own except
    those about the message itself. Responses at the same time as a revisit
    count as earlier; of several at one time the largest ``record_id`` counts.

    The search runs within chunks of time and takes over the last response
    of earlier chunks, so a URL that is captured all the time is spread over
    many tasks.
    """
    captures = records.where("status in (200, 304)").select(
        "record_id", canonical_url(F.col("url")).alias("url"), "fetched_at", (F.col("status") == 304).alias("revisit"), "headers",
        F.floor(F.unix_timestamp("fetched_at") / chunk_seconds).alias("chunk"),
    )
    placed = captures.where("url is not null and fetched_at is not null")
    response = F.when(~F.col("revisit"), F.struct("fetched_at", "record_id", F.col("headers").alias("headers")))

    order = ["fetched_at", "revisit", "record_id"]
    last_here = F.last(response, ignorenulls=True)
    within = Window.partitionBy("url", "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = placed.withColumn("here", last_here.over(within)).where("revisit").drop("revisit")

    key = F.struct("fetched_at", "record_id")
    chunks = placed.groupBy("url", "chunk").agg(F.max_by(response, F.when(~F.col("revisit"), key)).alias("last"))
    earlier = Window.partitionBy("url").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("url", "chunk", F.last("last", ignorenulls=True).over(earlier).alias("before"))

    lost = captures.where("revisit and (url is null or fetched_at is null)")
    found = (
        found.join(chunks, ["url", "chunk"], "left").withColumn("found", F.coalesce("here", "before"))
        .select("record_id", "url", "fetched_at", "headers", "found")
        .unionByName(lost.select("record_id", "url", "fetched_at", "headers"), allowMissingColumns=True)
    )
    same = _same_version(F.col("headers"), F.col("found.headers"))
    outcome = F.when(F.col("found").isNull(), "missing").when(same, "resolved").otherwise("changed")
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at",
        F.col("found.record_id").alias("response_id"), F.col("found.fetched_at").alias("response_at"),
        F.when(F.col("outcome") == "resolved", _merged(F.col("found.headers"), F.col("headers"))).alias("headers"), "outcome",
    )


def _same_version(revisit: Column, response: Column) -> Column:
    tags = [F.regexp_replace(headers["etag"], "^W/", "") for headers in (revisit, response)]
    dates = [headers["last-modified"] for headers in (revisit, response)]
    return F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(True))


def _merged(stored: Column, update: Column) -> Column:
    none = F.create_map().cast("map<string,string>")
    stored, update = F.coalesce(stored, none), F.coalesce(update, none)
    update = F.map_filter(update, lambda name, _: ~name.isin(KEPT_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(update, name)), update)
