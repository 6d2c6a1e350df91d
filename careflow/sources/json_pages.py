"""Extract JSON records from paginated responses in the landing zone."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.json_values import is_json_object
from careflow.sources.listing import FileListing, normalise_view_path

# The key under which the facility registry wraps a page's records.
ENVELOPE_KEY = "estabelecimentos"
PAGE_KEY = ["feed_id", "page_no"]
RECORD_KEY = [*PAGE_KEY, "record_no"]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def scan_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``.json`` files as pages, deriving the feed ID and page number from each path.

    The file name's numeric suffix is the page number; the rest of the path is the feed ID. A name
    without a number is page 0, so a standalone array of records is a single-page feed.
    """
    files = FileListing.under(spark, root, "*.json").load("text", wholetext=True)
    path = normalise_view_path(F.col("_metadata.file_path"))
    suffix_regex = r"([0-9]{0,9})\.json\z"
    return files.select(
        F.regexp_replace(path, suffix_regex, "").alias("feed_id"),
        F.coalesce(
            F.regexp_extract(path, suffix_regex, 1).try_cast("int"), F.lit(0)
        ).alias("page_no"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def configure_json(spark: SparkSession) -> None:
    """Set the variant parsing and storage options, which Spark only exposes at session level.

    Duplicate object keys resolve to the last value. Variant shredding is disabled because it would
    convert integers to decimals in fields that also contain fractional values.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.variant.inferShreddingSchema", "false")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by feed ID and page number."""
    return pages.dropDuplicates(PAGE_KEY)


@cache
def _parse_body_array(kind: str, envelope: str) -> Column:
    """Parse the array in ``body``, either top-level or under ``envelope``; null otherwise."""
    body, array_type = F.col("body"), f"array<{kind}>"
    # Spark stops parsing after the first JSON value, so append a sentinel field that it only
    # reaches if the entire body is well-formed.
    body_with_sentinel = F.concat(F.lit('{"page":'), body, F.lit(',"is_whole":true}'))

    def parse_page(page_type: str) -> Column:
        parsed = F.from_json(
            body_with_sentinel,
            f"page {page_type}, is_whole boolean",
            _STRICT_JSON_OPTIONS,
        )
        return F.get(F.filter(F.array(parsed), lambda x: x["is_whole"]), 0)["page"]

    nested_array = parse_page(f"struct<`{envelope}`: {array_type}>")[envelope]
    return F.when(body.rlike(r"^\s*+\["), parse_page(array_type)).otherwise(
        nested_array
    )


def parse_page_records(envelope: str = ENVELOPE_KEY) -> Column:
    """Return the JSON objects in a page's ``body``; empty if it is malformed or has no array."""
    objects = F.filter(_parse_body_array("variant", envelope), is_json_object)
    return F.coalesce(objects, F.array().cast("array<variant>"))


def unnest_pages(pages: DataFrame, envelope: str = ENVELOPE_KEY) -> DataFrame:
    """Explode each page's ``body`` into rows of zero-based ``record_no`` and ``record``."""
    configure_json(pages.sparkSession)
    records = F.posexplode(parse_page_records(envelope)).alias("record_no", "record")
    return pages.select("*", records).drop("body")


def unnest_pages_with_text(pages: DataFrame, envelope: str = ENVELOPE_KEY) -> DataFrame:
    """Explode pages like :func:`unnest_pages`, adding each record's JSON as ``text``.

    Unlike the parsed record, the text preserves key order and distinguishes ``35.0`` from ``35``.
    """
    configure_json(pages.sparkSession)
    column_types = {"record": "variant", "text": "string"}
    zipped = F.arrays_zip(
        *[
            _parse_body_array(kind, envelope).alias(name)
            for name, kind in column_types.items()
        ]
    )
    objects = F.filter(zipped, lambda element: is_json_object(element["record"]))
    exploded = pages.select("*", F.posexplode(objects).alias("record_no", "both"))
    return exploded.select("*", "both.*").drop("body", "both")
