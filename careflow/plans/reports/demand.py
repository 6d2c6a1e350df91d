"""Demand reports by state, period, sex and age."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.functions.numeric import amount_sum
from careflow.functions.periods import period_to_year
from careflow.functions.text import (
    AGE_BAND_YEARS,
    OLDEST_AGE_BAND,
    SEX_LABELS,
    UNKNOWN_SEX,
)
from careflow.plans.inputs import read_valid_admissions
from careflow.session import checkpoint
from careflow.sources.lake import Lake, Table

CUBE = Table("gold", "cubo_internacoes")
DISTINCT_SKETCHES = Table("gold", "resumos_distintos")

CUBE_DIMENSIONS = ("codigo_uf", "ano_cmpt", "sexo", "age_band")
STATE_MONTH_KEYS = ["codigo_uf", "competencia"]

_SEXES = [*SEX_LABELS.values(), UNKNOWN_SEX]
_AGE_BANDS = list(range(0, OLDEST_AGE_BAND + 1, AGE_BAND_YEARS))
# Each dimension has one slot per value plus one for its subtotal. Age has another for unknown.
_AGE_SLOTS = len(_AGE_BANDS) + 2
_NUM_SLOTS = (len(_SEXES) + 1) * _AGE_SLOTS

# 2**14 registers per sketch give a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def _slot_index(by_sex: Column, by_age: Column) -> Column:
    """Return the bitmask slot for a sex and age band, either of which may be rolled up."""
    sex_index = F.array_position(F.lit(_SEXES), F.col("sexo"))
    age_index = (
        F.coalesce(F.array_position(F.lit(_AGE_BANDS), F.col("age_band")), F.lit(0)) + 1
    )
    slot = F.when(by_sex, sex_index).otherwise(0) * _AGE_SLOTS + F.when(
        by_age, age_index
    ).otherwise(0)
    return slot.cast("int")


def _count_distinct_facilities(facility_bitmasks: DataFrame) -> DataFrame:
    """Count distinct facilities per slot for each state and year (``outer``), with subtotals."""
    state, year = outer_dimensions = CUBE_DIMENSIONS[:2]
    grouping_sets = [
        [*subset, "cnes"] for subset in (outer_dimensions, [state], [year], [])
    ]
    slot_counts = [F.sum(F.getbit("slots", F.lit(slot))) for slot in range(_NUM_SLOTS)]
    return (
        facility_bitmasks.groupingSets(grouping_sets, *outer_dimensions, "cnes")
        .agg(
            F.shiftright(F.grouping_id(), 1).alias("level"),
            F.bit_or("slots").alias("slots"),
        )
        .groupBy(F.struct("level", *outer_dimensions).alias("outer"))
        .agg(F.array(*slot_counts).alias("facilities"))
    )


def build_cube(admissions: DataFrame) -> DataFrame:
    """Aggregate measures over all subsets of the dimensions, with the grouping ID in ``totalled``.

    A distinct count in a plain cube would shuffle each facility once per cell in all 16 grouping
    sets. Instead, one bitmask per facility, state and year records the sex and age slots it served.
    """
    state, year, sex, age = CUBE_DIMENSIONS
    slots = [
        _slot_index(*flags) for flags in product([F.lit(True), F.lit(False)], repeat=2)
    ]
    bitmask = sum(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), slot) for slot in slots
    )
    preaggregated = checkpoint(
        admissions.withColumn("slots", bitmask)
        .groupingSets(
            [CUBE_DIMENSIONS, (state, year, "cnes")], *CUBE_DIMENSIONS, "cnes"
        )
        .agg(
            (F.grouping("cnes") == 1).alias("is_cell"),
            F.count("*").alias("admissions"),
            F.sum("dias_permanencia").alias("days"),
            amount_sum(F.col("valor_total")).alias("amount"),
            F.bit_or("slots").alias("slots"),
        )
    )
    measures = {
        "total_internacoes": F.sum("admissions"),
        "permanencia_media_dias": F.sum("days") / F.sum("admissions"),
        "valor_total": amount_sum(F.col("amount")),
    }
    cube = (
        preaggregated.filter("is_cell")
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().alias("totalled"),
            (F.grouping(sex) == 0).alias("by_sex"),
            (F.grouping(age) == 0).alias("by_age"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .withColumn(
            "outer", F.struct(F.shiftright("totalled", 2).alias("level"), state, year)
        )
    )
    facility_count = F.get("facilities", _slot_index(F.col("by_sex"), F.col("by_age")))
    return cube.join(
        _count_distinct_facilities(preaggregated.dropna(subset="cnes")), "outer", "left"
    ).select(
        F.col("totalled").cast("int"),
        *CUBE_DIMENSIONS,
        *measures,
        F.coalesce(facility_count, F.lit(0)).alias("estabelecimentos_distintos"),
    )


def build_monthly_sketches(admissions: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of records and facilities per state and month."""
    return (
        admissions.dropna(subset=STATE_MONTH_KEYS)
        .groupBy(*STATE_MONTH_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("n_aih", _SKETCH_PRECISION).alias("records"),
            F.hll_sketch_agg("cnes", _SKETCH_PRECISION).alias("facilities"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts per state-month, per state and overall."""

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column)).alias(
            f"distinct_{column}"
        )

    grain = F.when(F.grouping_id() == 0, "month").when(F.grouping_id() == 1, "state")
    return (
        sketches.rollup(*STATE_MONTH_KEYS)
        .agg(
            grain.otherwise("all").alias("grain"),
            F.sum("row_count").alias("row_count"),
            estimate_distinct("records"),
            estimate_distinct("facilities"),
        )
        .select(
            "grain",
            *STATE_MONTH_KEYS,
            "row_count",
            "distinct_records",
            "distinct_facilities",
        )
    )


def state_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals, seasonal index, year to date and year-over-year growth per state."""
    total = F.col("total_internacoes")
    period = F.col("competencia")
    monthly_totals = (
        read_valid_admissions(spark, data_dir, *STATE_MONTH_KEYS)
        .dropna()
        .groupBy(*STATE_MONTH_KEYS)
        .agg(F.count("*").alias("total_internacoes"))
    )
    # Periods are YYYYMM, so subtracting 100 gives the same month of the previous year.
    prior_year_window = (
        Window.partitionBy("codigo_uf").orderBy(period).rangeBetween(-100, -100)
    )
    year_window = Window.partitionBy("codigo_uf", period_to_year(period))
    return monthly_totals.withColumn(
        "earlier", F.max(total).over(prior_year_window)
    ).select(
        *monthly_totals.columns,
        (total / F.avg(total).over(year_window)).alias("seasonal_index"),
        F.sum(total).over(year_window.orderBy(period)).alias("year_to_date"),
        (total / F.col("earlier")).alias("growth_factor"),
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Store the main measures by state, year, sex and age band, with every subtotal."""
    fields = (*CUBE_DIMENSIONS, "cnes", "dias_permanencia", "valor_total")
    cube = build_cube(read_valid_admissions(spark, data_dir, *fields))
    return Lake(spark, base).store(CUBE, cube)


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Store sketches per state and month, then estimate distinct records and facilities."""
    admissions = read_valid_admissions(
        spark, data_dir, *STATE_MONTH_KEYS, "n_aih", "cnes"
    )
    return roll_up_sketches(
        Lake(spark, base).store(DISTINCT_SKETCHES, build_monthly_sketches(admissions))
    )
