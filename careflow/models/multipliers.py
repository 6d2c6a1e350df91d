"""Multiplicative models: a base value times one multiplier per categorical factor.

They suit high-cardinality factors such as diagnoses and facilities. Fitting takes one aggregation
per factor, scoring takes one lookup join per factor, and the model is a human-readable table of
``factor``, ``code`` and ``multiplier``. Null is a regular code; unseen codes get a multiplier of 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.errors import ModelError
from careflow.operators.joins import LookupTable
from careflow.session import map_concurrently, materialize, create_literal_df

# Maps a prior to an aggregate over ``rows`` and ``total`` giving the multiplier for ``predicted``.
MultiplierEstimator = Callable[[float], Column]

BASE_FACTOR = "base"


def event_rate(prior: float) -> Column:
    """Estimate observed over expected events for a 0/1 target, adding ``prior`` events to each."""
    return (F.sum("total") + prior) / (
        F.sum(F.col("rows") * F.col("predicted")) + prior
    )


def geometric_mean(prior: float) -> Column:
    """Estimate the geometric mean of actual over predicted values for a log-transformed target.

    The estimate is smoothed with ``prior`` pseudo-observations at a ratio of 1.
    """
    log_residual = F.col("total") - F.col("rows") * F.log("predicted")
    return F.exp(F.sum(log_residual) / (F.sum("rows") + prior))


def _factor_code(factor: str) -> Column:
    return F.coalesce(F.col(factor).cast("string"), F.lit(""))


def _predict(
    df: DataFrame, base: float, lookups: Iterable[tuple[str, LookupTable]]
) -> DataFrame:
    scored_df = df.withColumn("predicted", F.lit(base))
    product = (F.col("predicted") * F.coalesce("multiplier", F.lit(1.0))).alias(
        "predicted"
    )
    for factor, lookup in lookups:
        joined_df = lookup.join_to(
            scored_df.withColumn("code", _factor_code(factor)), "left"
        )
        scored_df = joined_df.select(*df.columns, product)
    return scored_df


def fit_multipliers(
    df: DataFrame,
    factors: Sequence[str],
    target: Column,
    estimator: MultiplierEstimator,
    prior: float,
) -> DataFrame:
    """Fit the multipliers of ``factors`` in order, holding the other factors fixed at each step.

    Repeat a factor to refine it. The prior shrinks the multipliers of rare codes towards 1 and
    matters less as data grows. All passes read ``df`` pre-aggregated by combination of codes.
    """
    aggregates = (F.count("*").alias("rows"), F.sum(target).alias("total"))
    aggregated_df = materialize(df.groupBy(*dict.fromkeys(factors)).agg(*aggregates))
    base = _predict(aggregated_df, 1.0, ()).agg(estimator(0)).first()[0]
    if base is None:
        raise ModelError("there is no row to learn from")

    lookups: dict[str, LookupTable] = {}
    for factor in factors:
        lookups.pop(factor, None)
        by_code = _predict(aggregated_df, base, lookups.items()).groupBy(
            _factor_code(factor).alias("code")
        )
        lookups[factor] = LookupTable(
            by_code.agg(estimator(prior).alias("multiplier")), ["code"]
        )

    schema = "factor string, code string, multiplier double"
    factor_dfs = [
        lookup.rows.withColumn("factor", F.lit(name))
        for name, lookup in lookups.items()
    ]
    base_df = create_literal_df(df.sparkSession, [(BASE_FACTOR, "", base)], schema)
    return reduce(DataFrame.unionByName, factor_dfs, base_df)


def apply_multipliers(
    df: DataFrame, factors: Iterable[str], model_df: DataFrame
) -> DataFrame:
    """Add ``predicted`` using a model table from :func:`fit_multipliers` with the same factors."""

    def get_multipliers(factor: str) -> DataFrame:
        return model_df.filter(F.col("factor") == factor).select("code", "multiplier")

    names = list(dict.fromkeys(factors))
    lookups = map_concurrently(
        df.sparkSession,
        lambda name: LookupTable(get_multipliers(name), ["code"]),
        names,
    )
    return _predict(
        df, get_multipliers(BASE_FACTOR).first().multiplier, zip(names, lookups)
    )
