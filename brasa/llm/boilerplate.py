"""Removing lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.operators.staging import materialize

#: Repeated lines of all sites that are sent to every executor; with more, the join is a salted shuffle.
BROADCAST_LINES = 2_000_000
SALTS = 32
_LINE_HASHES = "transform(split({text}, '\\n'), line -> if(trim(line) = '', null, xxhash64(trim(line))))"


def site_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """Hashes of the boilerplate lines of each site: `site`, `lines`.

    A line is boilerplate when more than `max_ratio` of the site's pages, and at least `min_pages`,
    hold it.  Pages written one by one hardly share a whole line, while the menus and footers of one
    section of a site may stand on only a few per cent of its pages; hence the low ratio.  Pages with
    the same text count as one, so copies of a page don't condemn its lines.
    """
    pages = docs.select(F.col(f"`{site}`").alias("site"), F.xxhash64(f"`{text}`").alias("page"), F.expr(f"array_distinct(array_compact({_LINE_HASHES.format(text=f'`{text}`')}))").alias("lines")).where(F.col(f"`{text}`").isNotNull())
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("total"))
    holding = pages.select("site", "page", F.explode("lines").alias("line")).distinct().groupBy("site", "line").agg(F.count("*").alias("holding")).where(F.col("holding") >= min_pages)
    frequent = holding.alias("h").join(totals.alias("t"), F.expr("h.site <=> t.site")).where(F.col("holding") > max_ratio * F.col("total"))
    return frequent.groupBy("h.site").agg(F.collect_list("line").alias("lines"))


def drop_site_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """The documents without their site's boilerplate lines, plus `lines_dropped`.

    Lines are compared without surrounding spaces; blank lines stay.  A null text stays null and drops
    nothing; rows without a site form a site of their own.  An existing `lines_dropped` is replaced.
    """
    found = materialize(site_boilerplate(docs, site, text, max_ratio, min_pages)).select(F.col("site").alias("_site"), F.col("lines").alias("_lines"))
    same_site = F.col(f"`{site}`").eqNullSafe(F.col("_site"))
    names = [c for c in docs.columns if c != "lines_dropped"]
    if (found.agg(F.sum(F.size("_lines"))).first()[0] or 0) <= BROADCAST_LINES:
        joined = docs.join(F.broadcast(found), same_site, "left")
    else:
        salted = found.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = docs.withColumn("_deal", F.pmod(F.xxhash64(f"`{text}`"), F.lit(SALTS))).join(salted, same_site & (F.col("_deal") == F.col("_salt")), "left")
    kept = F.expr(f"filter(split(`{text}`, '\\n'), line -> not coalesce(array_contains(_lines, xxhash64(trim(line))), false))")
    before = F.size(F.split(f"`{text}`", "\n"))
    return (
        joined.withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
        .withColumn("lines_dropped", F.when(F.col("_kept").isNotNull(), before - F.size("_kept")).otherwise(0))
        .withColumn(text, F.when(F.col("lines_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col(f"`{text}`")))
        .select(*[f"`{c}`" for c in names], "lines_dropped")
    )
