"""Read CSV files that each have their own separator, column order and quoting.

Spark's CSV reader applies one dialect and one column order to all files. Here each line is tagged
with its own file's layout, so any mix of files is read in one job. Multiline records are not
supported.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from careflow.errors import MissingDataError
from careflow.functions.parsing import parse_digits
from careflow.operators.joins import lookup_join
from careflow.operators.layout import evaluate_once, repartition_small_scan
from careflow.sources.listing import FileListing

LATIN_1 = "ISO-8859-1"

_LINE_END_PATTERN = r"\r?\n"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def _split_fields(line: Column, separator: Column) -> Column:
    """Split a line into unquoted fields. Separators inside quotes are treated as data."""

    def split_on(sep: str) -> Column:
        field_pattern = F.lit(f"{sep}({_QUOTED_FIELD_PATTERN}(?={sep}|\\z)|[^{sep}]*+)")
        unquoted_fields = F.transform(
            F.regexp_extract_all(F.concat(F.lit(sep), line), field_pattern, 1), _unquote
        )
        return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, sep))

    return F.when(separator == ";", split_on(";")).otherwise(split_on(","))


def _with_layout(files: DataFrame, header: Column, schema: StructType) -> DataFrame:
    separator = F.when(header.contains(";"), ";").otherwise(",")
    column_names = _split_fields(F.upper(header), separator)
    positions = [
        F.nullifzero(F.array_position("names", name.upper())).cast("int").alias(name)
        for name in schema.names
    ]
    return (
        evaluate_once(files, separator=separator, names=column_names)
        .withColumns({"width": F.size("names"), "positions": F.struct(*positions)})
        .drop("names")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    split_lines = evaluate_once(
        lines.filter(F.col("line") != ""),
        fields=_split_fields(F.col("line"), F.col("separator")),
    )
    return split_lines.withColumn("accepted", F.size("fields") == F.col("width"))


def parse_file_headers(
    files: DataFrame, content_col: str, schema: StructType, encoding: str = LATIN_1
) -> DataFrame:
    """Parse the header of each file stored in the binary column ``content_col``.

    The header is the first non-empty line. Adds ``header_no``, ``separator``, ``width`` and
    ``positions``, which holds the 1-based header position of each ``schema`` column, or null.
    """
    leading_text = F.regexp_extract(
        F.decode(content_col, encoding), r"^(?:\r?\n)*+[^\r\n]*", 0
    )
    with_leading_lines = evaluate_once(
        files, opening=F.split(leading_text, _LINE_END_PATTERN)
    )
    files_with_layout = _with_layout(
        with_leading_lines, F.element_at("opening", -1), schema
    )
    return files_with_layout.withColumn("header_no", F.size("opening")).drop("opening")


def explode_csv_lines(
    files: DataFrame,
    content_col: str,
    schema: StructType,
    encoding: str = LATIN_1,
    having: str = "",
) -> DataFrame:
    """Explode the files in the binary column ``content_col`` into one row per non-empty data line.

    Adds the layout columns plus ``line_no`` (1-based), ``line``, ``fields`` and ``accepted``, which
    is false if the line's field count differs from the header's. Lines that do not contain the
    substring ``having`` are filtered out before splitting.
    """
    lines = F.posexplode(
        F.split(F.decode(content_col, encoding), _LINE_END_PATTERN)
    ).alias("index", "line")
    return _with_fields(
        parse_file_headers(repartition_small_scan(files), content_col, schema, encoding)
        .select("*", lines)
        .filter((F.col("index") >= F.col("header_no")) & F.col("line").contains(having))
        .withColumn("line_no", F.col("index") + 1)
        .drop(content_col, "index")
    )


def _get_field(name: str) -> Column:
    return F.get("fields", F.col("positions")[name] - 1)


@cache
def field_value(field: StructField) -> Column:
    """Return the field cast to its declared type, or null if it is missing, empty or malformed."""
    raw_value = _get_field(field.name)
    if isinstance(field.dataType, IntegralType):
        return parse_digits(raw_value, field.dataType.simpleString())
    return F.when(raw_value != "", raw_value.try_cast(field.dataType))


def is_malformed(field: StructField) -> Column:
    """Check whether the field is non-empty but cannot be parsed as its declared type."""
    return (_get_field(field.name) != "") & field_value(field).isNull()


def parse_accepted_records(
    lines: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Parse the accepted lines into the columns of ``schema``, preceded by ``passthrough_cols``."""
    parsed_columns = [field_value(field).alias(field.name) for field in schema]
    return lines.filter("accepted").select(*passthrough_cols, *parsed_columns)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    encoding: str = LATIN_1,
    pattern: str = "*.{csv,CSV}",
) -> DataFrame:
    """Read the accepted lines of the files at or under ``path`` whose name matches ``pattern``.

    Files of any size are split across tasks: a first pass finds each file's header, and a second
    joins its layout to the lines. Repeated header lines are skipped.
    """
    text_df = FileListing.under(spark, path, pattern).load("text")
    # inputFiles() transfers paths to Python one at a time, so only call it when there are no rows.
    if text_df.isEmpty() and not text_df.inputFiles():
        raise MissingDataError(f"no CSV file under {path}")
    lines = text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.decode(F.col("value").cast("binary"), encoding).alias("line"),
    )
    headers = (
        lines.filter((F.col("block") == 0) & (F.col("line") != ""))
        .withColumn("arrival", F.monotonically_increasing_id())
        .groupBy("file_path")
        .agg(F.min_by("line", "arrival").alias("header"))
    )
    lines_with_layout = lookup_join(
        lines, _with_layout(headers, F.col("header"), schema), ["file_path"]
    )
    return parse_accepted_records(
        _with_fields(lines_with_layout.filter(F.col("line") != F.col("header"))), schema
    )
