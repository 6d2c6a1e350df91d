"""Data quality audits for bed reports and their source CSV files."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow import schemas
from careflow.functions.numeric import sum_where
from careflow.functions.parsing import parse_int
from careflow.functions.periods import is_valid_period
from careflow.functions.text import match_key
from careflow.operators.distributions import count_values
from careflow.plans.inputs import parse_bed_file_lines
from careflow.session import checkpoint
from careflow.sources import landing
from careflow.sources.csv_files import parse_file_headers, is_malformed
from careflow.sources.lake import Lake, Table

QUARANTINE = Table("quarantine", "leitos")


def _any_of(conditions: list[Column]) -> Column:
    return reduce(operator.or_, conditions)


def find_rule_violations(beds: DataFrame, states: DataFrame) -> DataFrame:
    """Return one row per bed report and violated rule, with the rule name in ``broken_rule``."""
    counts = total, public, icu, public_icu = list(
        map(F.col, schemas.BED_COUNT_COLUMNS)
    )
    is_known_state = F.col("uf").isin(list(landing.collect_state_codes(states)))
    rules = {
        "bad_period": F.col("comp").isNull() | ~is_valid_period(F.col("comp")),
        "unknown_state": F.col("uf").isNull() | ~is_known_state,
        "bad_facility": parse_int(F.col("cnes")).isNull(),
        "missing_count": _any_of([count.isNull() for count in counts]),
        "negative_count": F.least(*counts) < 0,
        "public_above_total": (public > total) | (public_icu > icu),
        "icu_above_total": icu > total,
    }
    violations = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return beds.withColumn("broken_rule", F.explode(violations)).dropna(
        subset="broken_rule"
    )


def bed_file_audit(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Check each raw bed file's dialect, columns and lines, and quarantine the malformed lines."""
    files = landing.bed_files(spark, data_dir)
    is_accepted = F.col("accepted")
    line_count = F.col("copies")
    int_fields = [field for field in schemas.BEDS if field.dataType == schemas.INT]
    # Keep one row per rejected line, but aggregate accepted lines into a few rows per file.
    line_summary = checkpoint(
        count_values(
            parse_bed_file_lines(files),
            "file_id",
            "file_name",
            is_accepted,
            _any_of([is_malformed(field) for field in int_fields]).alias(
                "is_unreadable"
            ),
            *[
                F.when(~is_accepted, F.col(name)).alias(name)
                for name in ("line_no", "line")
            ],
        )
    )
    rejected = line_summary.filter(~is_accepted).select(
        "file_id", "file_name", "line_no", "line"
    )
    Lake(spark, base).write(QUARANTINE, rejected)

    counts = line_summary.groupBy("file_id").agg(
        sum_where(is_accepted, line_count).alias("accepted_lines"),
        sum_where(~is_accepted, line_count).alias("rejected_lines"),
        sum_where(is_accepted & F.col("is_unreadable"), line_count).alias(
            "unreadable_lines"
        ),
    )
    missing_columns = [
        F.when(F.col("positions")[name].isNull(), name.upper())
        for name in sorted(schemas.BEDS.names, key=str.upper)
    ]
    headers = parse_file_headers(files, "csv_bytes", schemas.BEDS).select(
        "file_id",
        "file_name",
        "separator",
        F.concat_ws(",", *missing_columns).alias("missing_columns"),
    )
    return headers.join(counts, "file_id", "left").fillna(0, counts.columns[1:])


def bed_report_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bed reports whose keys or counts would distort capacity, one row per violated rule."""
    violations = find_rule_violations(
        landing.beds(spark, data_dir), landing.states(spark, data_dir)
    )
    return violations.select("comp", "uf", "cnes", "broken_rule")


def bed_municipality_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match municipality names in bed reports to codes, leaving ambiguous names unmatched."""
    municipality_lookup = (
        landing.municipalities(spark, data_dir)
        .groupBy(
            match_key(F.col("uf")).alias("state"),
            match_key(F.col("nome")).alias("name"),
        )
        .agg(F.count("*").alias("candidates"), F.min("municipio_codigo").alias("code"))
    )
    reported_names = count_values(
        landing.beds(spark, data_dir), "uf", "municipio"
    ).withColumns(
        {"state": match_key(F.col("uf")), "name": match_key(F.col("municipio"))}
    )
    return reported_names.join(municipality_lookup, ["state", "name"], "left").select(
        "uf",
        "municipio",
        F.col("copies").alias("bed_rows"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("code")).alias("municipio_codigo"),
    )
