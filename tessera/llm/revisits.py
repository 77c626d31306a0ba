"""Resolution of "not modified" captures in web archives.

A revisit record has no body: the server said that the page was as before. It is resolved by an as-of
join to the latest earlier full response of the same canonical URL, if its validators agree, and takes
over that response's headers, updated by those that a "not modified" answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields that a "not modified" answer may replace (RFC 9110, 15.4.5).
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
#: Captures of one URL are joined within periods of this length, so that a busy URL spreads over tasks.
PERIOD_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """URL without scheme, ``www.``, user, default port, fragment and empty query, its host in lower case."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^\w+://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1)), r"^(?:[^@]*@)?(?:www\.)?|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_replace(rest, r"^[^/?]*", ""), r"\?$", "")
    return F.concat(host, F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))


def _fields(headers: Column) -> Column:
    """Header fields as (``key``, ``value``) with lower-case names, the first of each name only."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(F.trim(e["key"])).alias("key"),
                                                                     e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    first = F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1)
    return F.coalesce(first, F.array().cast("array<struct<key:string,value:string>>"))


def _field(fields: Column, name: str) -> Column:
    return F.get(F.filter(fields, lambda e: e["key"] == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit in ``records``.

    Input: ``record_id``, ``kind`` ("response" or "revisit"), ``url``, ``captured`` (timestamp),
    ``digest`` of the body, and ``headers`` (map). Output: ``record_id``, ``url``, ``captured``,
    ``outcome``, ``response_id``, ``digest`` and ``headers``. ``outcome`` is "resolved"; "changed" if
    the entity tags differ or, without tags on both sides, the modification times or else the digests;
    or "missing" if no earlier response exists. Only resolved revisits have a response, a digest and
    merged headers. A response of the same instant isn't earlier; of two equally late ones the greater
    id counts. Records without URL or time resolve to nothing, and other kinds are ignored.
    """
    at = F.unix_micros("captured")
    rows = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "kind", "url", "captured", "digest", canonical_url(F.col("url")).alias("page"), at.alias("at"),
        F.floor(at / (PERIOD_SECONDS * 1_000_000)).alias("period"), _fields(F.col("headers")).alias("fields"))
    full = F.when(F.col("kind") == "response", F.struct("at", "record_id", "digest", "fields"))
    period = Window.partitionBy("page", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    usable = rows.where("page is not null and at is not null")
    last = (usable.groupBy("page", "period").agg(F.max(full).alias("last"))
            .select("page", "period", F.max("last").over(before).alias("carried")))
    found = usable.withColumn("near", F.max(full).over(period)).where("kind = 'revisit'").join(last, ["page", "period"])
    found = found.withColumn("full", F.coalesce("near", "carried"))
    lost = rows.where("kind = 'revisit' and (page is null or at is null)").withColumn("full", F.lit(None).cast(found.schema["full"].dataType))
    found = found.select(*lost.columns).unionByName(lost)

    old, new = F.col("full.fields"), F.col("fields")

    def differ(name: str) -> Column:
        tag = lambda fields: F.regexp_replace(_field(fields, name), r"^W/", "")
        return tag(old) != tag(new)

    changed = F.coalesce(differ("etag"), differ("last-modified"), F.col("full.digest") != F.col("digest"), F.lit(False))
    outcome = F.when(F.col("full").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    update = F.filter(new, lambda e: e["key"].isin(PERMITTED))
    kept = F.filter(old, lambda e: ~F.exists(update, lambda u: u["key"] == e["key"]))
    good = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured", "outcome", F.when(good, F.col("full.record_id")).alias("response_id"),
        F.when(good, F.col("full.digest")).alias("digest"),
        F.when(good, F.map_from_entries(F.concat(kept, update))).alias("headers"))
