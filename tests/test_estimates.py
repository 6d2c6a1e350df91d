"""Check that sketch and sample estimates stay within their error bounds."""

from collections import Counter

import numpy as np
import pytest

from careflow.plans.analysis import stays
from careflow.plans.inputs_sql import SOURCE_COLUMNS, VALID_ADMISSIONS
from careflow.plans.medallion.sql import SILVER_ADMISSIONS
from careflow.plans.reports import demand, diagnoses
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql

QUANTILES = {"mediana": 0.5, "p90": 0.9, "p99": 0.99}


@pytest.fixture(params=["large_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_summary_matches(row, values, rank_error):
    assert (row.minimo, row.maximo) == (values.min(), values.max())
    assert row.minimo <= row.mediana <= row.p90 <= row.p99 <= row.maximo
    for name, quantile in QUANTILES.items():
        assert (values < row[name]).sum() <= (quantile + rank_error) * len(values)
        assert (values <= row[name]).sum() >= (quantile - rank_error) * len(values)


def load_lengths_of_stay(data_dir):
    return run_sql(data_dir, SILVER_ADMISSIONS)["dias_permanencia"].to_numpy()


def test_stay_summary(spark, data_dir):
    (summary,), stay_days = stays.stay_summary(
        spark, data_dir
    ).collect(), load_lengths_of_stay(data_dir)
    assert_summary_matches(summary, stay_days, 0.002)
    assert summary.internacoes_longa_permanencia == (stay_days > 90).sum()


def test_amount_quantiles(spark, data_dir):
    admissions = run_sql(
        data_dir, f"SELECT diagnostico, valor_total FROM ({VALID_ADMISSIONS})"
    )
    amounts = dict(list(admissions.to_pandas().groupby("diagnostico").valor_total))
    rows = diagnoses.approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row.diagnostico for row in rows) == sorted(amounts)
    for row in rows:
        assert row.total_internacoes == len(amounts[row.diagnostico])
        assert_summary_matches(row, amounts[row.diagnostico].values, 0.005)


def test_distinct_counts_roll_up_from_stored_sketches(spark, data_dir, lake):
    exact_sql = f"""
    SELECT ['month', 'state', '', 'all'][grouping(codigo_uf, competencia) + 1], codigo_uf,
        competencia, count(*), count(DISTINCT n_aih), count(DISTINCT cnes)
    FROM ({VALID_ADMISSIONS}) WHERE codigo_uf IS NOT NULL AND competencia IS NOT NULL
    GROUP BY ROLLUP (codigo_uf, competencia)"""
    estimates = to_sorted_rows(
        demand.approx_distinct_rollup(spark, data_dir, lake.base)
    )
    assert (
        to_sorted_rows(demand.roll_up_sketches(lake.read(demand.DISTINCT_SKETCHES)))
        == estimates
    )
    for estimate, expected in zip(
        estimates, to_sorted_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert estimate[:4] == expected[:4]
        assert estimate[4:] == pytest.approx(expected[4:], rel=0.05, abs=2)


def test_stay_histogram_is_exact_for_small_input(spark, rough_dir):
    counts, edges = (
        a.tolist()
        for a in np.histogram(load_lengths_of_stay(rough_dir).clip(max=60), 30)
    )
    expected = list(zip(range(1, 31), edges, edges[1:], counts))
    assert_rows_equal(stays.stay_histogram_sampled(spark, rough_dir), expected)


def test_stay_histogram_approximates_distribution_for_large_input(spark, large_dir):
    stay_days = load_lengths_of_stay(large_dir).clip(max=60)
    bins = stays.stay_histogram_sampled(spark, large_dir).orderBy("bin").toPandas()
    assert bins.frequency.sum() == 50_000 < len(stay_days)
    exact_counts = np.histogram(stay_days, [*bins.lower_edge, bins.upper_edge.max()])[0]
    np.testing.assert_allclose(
        bins.frequency / 50_000, exact_counts / len(stay_days), atol=0.012
    )


def test_admission_sample_is_representative_subset(spark, large_dir):
    population = run_sql(large_dir, f"SELECT n_aih, {SOURCE_COLUMNS} FROM admissions")
    sample = stays.admission_sample(spark, large_dir).toArrow()
    assert sample.num_rows == 50_000
    assert Counter(to_sorted_rows(sample)) <= Counter(to_sorted_rows(population))
    for column in ("ano_cmpt", "mes_cmpt", "munic_mov"):
        sample_counts = Counter(sample[column].to_pylist())
        for value, count in Counter(population[column].to_pylist()).items():
            assert sample_counts[value] / 50_000 == pytest.approx(
                count / population.num_rows, abs=0.012
            )
