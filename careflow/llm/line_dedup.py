"""Drop boilerplate: the lines that a site repeats on too large a share of its pages.

Only built-in functions are used. Lines are counted as hashes, summed inside each task first, so a
large site spreads over all tasks by line. A site cannot have more boilerplate lines than its mean
lines per page divided by the ratio, which bounds the one list that is gathered per site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.runtime import temp_column_name
from careflow.operators.joins import BROADCAST_THRESHOLD_BYTES, lookup_join

MAX_PAGE_RATIO = 0.01
MIN_PAGES = 5


def _split_lines() -> Column:
    return F.split(F.col("text"), "\n")


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _sorted_array_contains(key: Column, ordered: Column) -> Column:
    """Binary search in a sorted array, which may be null."""

    def advance(place: Column, power: Column) -> Column:
        further = place + F.pow(2, power).cast("int")
        return F.when(F.get(ordered, further) <= key, further).otherwise(place)

    powers = F.sequence(F.length(F.bin(F.array_size(ordered))) - 1, F.lit(0))
    return F.get(ordered, F.aggregate(powers, F.lit(0), advance)).eqNullSafe(key)


def find_boilerplate_lines(
    pages: DataFrame,
    host: str | Column,
    max_ratio: float = MAX_PAGE_RATIO,
    min_pages: int = MIN_PAGES,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    count_copies: bool = True,
) -> DataFrame:
    """One row per boilerplate line: the hashes ``site`` and ``line``, ``pages``, ``site_pages``."""
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    site = F.xxhash64(host).alias("site")
    totals = pages.groupBy(site).agg(F.count("*").alias("site_pages"))
    distinct = F.array_except(
        F.transform(_split_lines(), _hash_line), F.array(_hash_line(F.lit("")))
    )
    n_pages = F.count("*") if count_copies else F.count_distinct("page")
    repeated = (
        pages.select(site, F.xxhash64("text").alias("page"), "text")
        .select("site", "page", F.explode(distinct).alias("line"))
        .groupBy("site", "line")
        .agg(n_pages.alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    shares = lookup_join(repeated, totals, ["site"], "inner", broadcast_bytes)
    return shares.filter(F.col("pages") / F.col("site_pages") > max_ratio)


def drop_boilerplate(
    pages: DataFrame,
    host: str | Column = "source",
    max_ratio: float = MAX_PAGE_RATIO,
    min_pages: int = MIN_PAGES,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    count_copies: bool = True,
) -> DataFrame:
    """Remove from ``text`` the lines found on more than ``max_ratio`` of their host's pages.

    A line must also be on ``min_pages`` pages, or a small site would lose everything. Lines are
    compared without surrounding blanks and count once per page; blank lines always stay. Without
    ``count_copies`` a line counts once for all pages of the same text, so copies keep their own.

    Every row comes back, with ``n_lines`` and ``n_dropped`` added or replaced. Rows without a host
    form one site. A repeated row is one more page. A null text is a page without lines and stays
    null, and a page of nothing but boilerplate becomes empty.
    """
    site, listed, lines, keys, kept = (temp_column_name() for _ in range(5))
    found = find_boilerplate_lines(
        pages, host, max_ratio, min_pages, broadcast_bytes, count_copies
    )
    in_order = F.sort_array(F.collect_list("line")).alias(listed)
    per_site = found.groupBy(F.col("site").alias(site)).agg(in_order)
    sited = pages.withColumn(site, F.xxhash64(host))

    def unless_listed(line: Column, key: Column) -> Column:
        return F.when(~_sorted_array_contains(key, F.col(listed)), line)

    return (
        lookup_join(sited, per_site, [site], "left", broadcast_bytes)
        .withColumn(lines, _split_lines())
        .withColumn(keys, F.transform(lines, _hash_line))
        .withColumn(kept, F.array_compact(F.zip_with(lines, keys, unless_listed)))
        .withColumns(
            {
                "text": F.array_join(kept, "\n"),
                "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
                "n_dropped": F.coalesce(F.size(lines) - F.size(kept), F.lit(0)).cast(
                    "long"
                ),
            }
        )
        .drop(site, listed, lines, keys, kept)
    )
