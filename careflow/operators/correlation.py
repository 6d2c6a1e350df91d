"""Compute a correlation matrix in long format."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.numeric import has_multiple_values
from careflow.session import create_literal_df


def compute_correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of every pair of measures in a single pass.

    Each pair uses only the rows where both measures are non-null, counted in ``rows``. The
    correlation is null if either measure is constant on those rows.
    """

    def build_pair_struct(first: str, second: str) -> Column:
        return F.expr(f"""struct('{first}' AS measure_a, '{second}' AS measure_b,
            if(`{second}` IS NULL, NULL, double(`{first}`)) AS a,
            if(`{first}` IS NULL, NULL, double(`{second}`)) AS b)""")

    pairs = list(combinations(sorted(measures), 2))
    observed_df = df.select(
        F.inline(F.array(*[build_pair_struct(*pair) for pair in pairs]))
    )
    # A placeholder row per pair keeps the matrix complete when the input is empty.
    placeholder_df = create_literal_df(
        df.sparkSession, pairs, "measure_a string, measure_b string"
    )
    a, b = F.col("a"), F.col("b")
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        observed_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("measure_a", "measure_b")
        .agg(
            F.count(a).alias("rows"),
            F.when(has_multiple_values(a) & has_multiple_values(b), pearson).alias(
                "correlation"
            ),
        )
    )
