"""Web captures that only say "not modified", resolved to the response they confirm.

A revisit (status 304) stands for the latest earlier full response of the same canonical URL,
provided that their validators agree.  The result has that response's body, and its headers
updated by those that a 304 may change.

The search for the latest response runs over the captures sorted by URL and time and cut into
ranges of similar size, so a URL with a third of all captures spans many tasks; what a
range does not know comes from a summary with one row per URL and range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from keelson.llm.storage import stored

#: Headers that describe the stored body or one connection; a 304 does not change them.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """Host in lower case and path, without scheme, default port, fragment and closing slash."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^https?://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(?:80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/?\??$", "")
    return F.concat(host, rest)


def _headers(column: str) -> Column:
    """Header names in lower case; of names that then are equal the first counts."""
    entries = F.map_entries(F.coalesce(column, F.create_map().cast("map<string,string>")))
    names = F.transform(entries, lambda x: F.lower(x["key"]))
    once = F.filter(entries, lambda x, i: F.array_position(names, F.lower(x["key"])) == i + 1)
    return F.map_from_entries(F.transform(once, lambda x: F.struct(F.lower(x["key"]), x["value"])))


def _latest_responses(captures: DataFrame) -> DataFrame:
    """``capture_id`` of each revisit with ``response_id``, the latest earlier response or null."""
    order = ["time", "capture_id"]
    rows = stored(captures.repartitionByRange("url", *order).withColumn("range", F.spark_partition_id()), "captures")
    response = F.when(F.col("full"), F.col("capture_id"))
    here = Window.partitionBy("url", "range").orderBy(*order)
    ends = rows.groupBy("url", "range").agg(F.max_by(response, F.when(F.col("full"), F.struct(*order))).alias("last"))
    earlier = ends.select("url", "range", F.last("last", True).over(
        Window.partitionBy("url").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    return (rows.withColumn("own", F.last(response, True).over(here)).filter(~F.col("full"))
            .join(earlier, ["url", "range"]).select("capture_id", "url", F.coalesce("own", "before").alias("response_id")))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit in ``captures`` (``capture_id``, ``url``, ``time``, ``status``, ``headers``, ``body``).

    Columns: ``capture_id``, ``url`` (canonical), ``response_id``, ``outcome``, ``headers`` and ``body``.  Outcomes:
    ``resolved``; ``changed`` where ETags differ, or without two ETags the times of modification;
    ``unverified`` where no validator is on both sides; ``missing`` without an earlier response.  Only
    resolved rows have headers and a body.  At equal times the lower ``capture_id`` is earlier.  Rows
    without id, URL or time cannot be placed and are left out; repeated rows count once.
    """
    rows = (captures.select("capture_id", canonical_url(F.col("url")).alias("url"), "time", "status", "headers", "body")
            .filter("capture_id is not null and url is not null and time is not null"))
    full = (F.col("status") == 200) & F.col("body").isNotNull()
    light = rows.filter(full | (F.col("status") == 304)).select("capture_id", "url", "time", full.alias("full"))
    found = _latest_responses(light.dropDuplicates(["capture_id"]))
    revisits = (rows.filter("status = 304").select("capture_id", _headers("headers").alias("new"))
                .dropDuplicates(["capture_id"]))
    responses = (rows.filter(full).select(F.col("capture_id").alias("response_id"), _headers("headers").alias("old"), "body")
                 .dropDuplicates(["response_id"]))
    both = found.join(revisits, "capture_id").join(responses, "response_id", "left")

    tags = [F.regexp_replace(F.col(x)["etag"], "^W/", "") for x in ("old", "new")]
    times = [F.col(x)["last-modified"] for x in ("old", "new")]
    same = F.coalesce(tags[0] == tags[1], times[0] == times[1])
    outcome = (F.when(F.col("response_id").isNull(), "missing").when(same, "resolved")
               .when(~same, "changed").otherwise("unverified"))
    allowed = F.map_filter("new", lambda k, _: ~k.isin(FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda k, _: ~F.array_contains(F.map_keys(allowed), k)), allowed)
    done = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome).select(
        "capture_id", "url", "response_id", "outcome", F.when(done, merged).alias("headers"), F.when(done, F.col("body")).alias("body"))
