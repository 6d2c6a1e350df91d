"""Apply pagination stop rules to paged feeds.

Each feed is read in page order. Reading stops before a page that is empty or starts with the
previous page's first record, which indicates a stuck service. It also stops after the page that
reaches the target record count, or at the page limit. The rules are evaluated on a small summary
of each page, never on the page bodies.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.operators.layout import evaluate_once
from careflow.operators.ordering import top_k_per_group
from careflow.session import get_fixed_partition_count
from careflow.sources.json_pages import (
    PAGE_KEY,
    configure_json,
    deduplicate_pages,
    parse_page_records,
    unnest_pages,
)

RecordPredicate = Callable[[Column], Column]


@dataclass(frozen=True)
class StopRules:
    """Stop a feed at ``target`` matching records (None for no target) or after ``max_pages``."""

    target: int | None = 300
    max_pages: int = 100


DEFAULT_STOP_RULES = StopRules()


def summarise_pages(pages: DataFrame, predicate: RecordPredicate) -> DataFrame:
    """Replace each page's body with the summary columns used by the stop rules.

    Adds ``records`` (the parsed records), ``scanned`` (record count), ``matched`` (matching record
    count) and ``opening`` (a hash of the first record that ignores key order).
    """
    configure_json(pages.sparkSession)
    records = F.col("records")
    return (
        evaluate_once(pages, records=parse_page_records())
        .drop("body")
        .withColumns(
            {
                "scanned": F.size(records),
                "matched": F.size(F.filter(records, predicate)),
                "opening": F.sha2(F.to_json(F.get(records, 0)), 256),
            }
        )
    )


def apply_stop_rules(
    summaries: DataFrame, rules: StopRules = DEFAULT_STOP_RULES
) -> DataFrame:
    """Apply the stop rules to the first ``max_pages`` pages of each feed and drop later pages.

    Adds ``is_read`` and ``stop_reason``. The reason is set only on the page where a feed stops:
    ``no_records``, ``repeated_page``, ``target``, ``page_limit`` or ``end``.
    """
    feed_window = Window.partitionBy("feed_id").orderBy("page_no")
    stop_before_reason = F.when(F.col("scanned") == 0, "no_records").when(
        F.col("opening") == F.lag("opening").over(feed_window), "repeated_page"
    )
    stop_after_reason = (
        F.when(F.sum("matched").over(feed_window) >= F.lit(rules.target), "target")
        .when(F.col("_turn") == rules.max_pages, "page_limit")
        .when(F.lead("page_no").over(feed_window).isNull(), "end")
    )
    is_reached = (
        F.count("_stop").over(feed_window.rowsBetween(Window.unboundedPreceding, -1))
        == 0
    )
    return (
        top_k_per_group(
            summaries, ["feed_id"], rules.max_pages, ["page_no"], rank="_turn"
        )
        .withColumns(
            {
                "_refusal": stop_before_reason,
                "_stop": F.coalesce(stop_before_reason, stop_after_reason),
            }
        )
        .withColumn("_is_reached", is_reached)
        .select(
            *summaries.columns,
            (F.col("_is_reached") & F.col("_refusal").isNull()).alias("is_read"),
            F.when(F.col("_is_reached"), F.col("_stop")).alias("stop_reason"),
        )
    )


def consolidate_pages(
    pages: DataFrame,
    predicate: RecordPredicate,
    rules: StopRules = DEFAULT_STOP_RULES,
    unnest: Callable[[DataFrame], DataFrame] = unnest_pages,
) -> DataFrame:
    """Return the matching records of the pages that pass the stop rules, flattened by ``unnest``.

    Page bodies are scanned and shuffled once. The shuffle deduplicates them and spreads parsing
    across all tasks; both the summaries and the records reuse its output.
    """
    pages = pages.filter(F.isnotnull("feed_id") & F.isnotnull("page_no"))
    pages = deduplicate_pages(
        pages.repartition(get_fixed_partition_count(pages.sparkSession), *PAGE_KEY)
    )
    summaries = summarise_pages(pages, predicate).select(
        *PAGE_KEY, "scanned", "matched", "opening"
    )
    selected_pages = apply_stop_rules(summaries, rules).filter(
        "is_read AND matched > 0"
    )
    records = unnest(
        pages.join(selected_pages.select(*PAGE_KEY), PAGE_KEY, "left_semi")
    )
    return records.filter(predicate(F.col("record")))
