"""Test clustering, regression and forecasting with synthetic data, brute force and holdout sets."""

import logging
import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from careflow.errors import MissingDataError, ModelError
from careflow.models.clustering import ProfileModel, fit_kmeans
from careflow.models.features import FeatureScaler
from careflow.models.forest import FittedForest, ForestSettings
from careflow.models.metrics import area_under_roc, mean_absolute_error, r2_score
from careflow.plans.analysis import admission_models, profiles, run, volume
from careflow.plans.analysis.forecast import forecast_demand, monthly_demand_forecast
from careflow.plans.analysis.sql import MODELLING_BASE, MODELLING_FEATURES
from careflow.plans.inputs_sql import VALID_ADMISSIONS
from careflow.plans.medallion.sql import NATIONAL_CARE_PRESSURE, SILVER_ADMISSIONS
from careflow.plans.reports.sql import FACILITY_PRESSURE
from careflow.sources.sinks import read_csv_export
from tests.builders import make_admission, make_bed_report
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows, run_sql

NAMES = list(profiles.PROFILE_NAMES)
FEATURES = list(profiles.PROFILE_FEATURES)
PARAMETRIZE_DATA_DIRS = pytest.mark.parametrize(
    "data_dir", ["medium_dir", "rough_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_min_inertia(points, k, n_init=150):
    """Return the lowest inertia over `n_init` runs of Lloyd's algorithm with k-means++ seeding."""
    rng = np.random.default_rng(0)
    min_inertia = math.inf
    for _ in range(n_init):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < k:
            sq_distances = compute_squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(25):
            labels = compute_squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        min_inertia = min(
            min_inertia, compute_squared_distances(points, centroids).min(axis=1).sum()
        )
    return min_inertia


def assert_well_clustered(points, labels, max_inertia_ratio):
    labels = np.unique(labels, return_inverse=True)[1]
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(3)])
    sq_distances = compute_squared_distances(points, centroids)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert sq_distances[
        range(len(points)), labels
    ].sum() <= max_inertia_ratio * compute_min_inertia(points, 3)


def load_z_scores(data_dir):
    features = (
        run_sql(data_dir, MODELLING_FEATURES).to_pandas().set_index("municipio_codigo")
    )
    return features.filter(like="z_")


def compute_exact_roc_auc(y_true, y_score):
    n_pos, n_neg = y_true.sum(), (~y_true).sum()
    return (y_score.rank()[y_true].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


class TestBuildingBlocks:
    def test_scaler_uses_population_stddev(self, spark):
        df = spark.createDataFrame([(None, 0.1), (1, 0.1), (2, 0.1)], "a int, b double")
        scaled_df = df.select(*FeatureScaler.fit(df, ["a", "b"]).scores())
        assert_rows_equal(
            scaled_df, [(-math.sqrt(1.5), 0.0), (0.0, 0.0), (math.sqrt(1.5), 0.0)]
        )

    def test_regression_metrics(self, spark):
        rows = [
            ("a", 1, 2.0),
            ("a", 3, 3.0),
            ("a", 5, 3.0),
            ("a", 99, None),
            ("flat", 4, 1.0),
        ]
        df = spark.createDataFrame(rows, "group string, actual int, predicted double")
        input_cols = (df.actual, df.predicted)
        metrics_df = df.groupBy("group").agg(
            r2_score(*input_cols), mean_absolute_error(*input_cols)
        )
        assert_rows_equal(metrics_df, [("a", 1 - 5 / 8, 1.0), ("flat", None, 3.0)])

    def test_area_under_roc_counts_ties_as_half(self, spark):
        rows = [(True, 1.0), (True, 0.4), (False, 0.4), (False, 0.0)]
        df = spark.createDataFrame(rows, "happened boolean, risk double")
        assert area_under_roc(df, df.happened, df.risk) == 0.875
        assert area_under_roc(df.where("happened"), df.happened, df.risk) is None

    def test_forest_identifies_informative_feature(self, spark):
        rng = Random(1)
        rows = [(n, rng.random(), n % 50, None, 3.0 * (n % 50)) for n in range(300)]
        df = spark.createDataFrame(
            rows, "id int, noise double, cause int, unknown int, y double"
        )
        features = ["noise", "cause", "unknown"]
        settings = ForestSettings(trees=20)
        forest = FittedForest.fit(df, ["id"], features, "y", settings)
        assert forest.importances()["cause"] > 0.99
        assert sum(forest.importances().values()) == pytest.approx(1)
        refit_forest = FittedForest.fit(
            df.repartition(5, F.rand(1)), ["id"], features, "y", settings
        )
        assert to_sorted_rows(refit_forest.predict(df)) == to_sorted_rows(
            forest.predict(df)
        )

    def test_extreme_outliers_do_not_cause_empty_clusters(self, spark):
        df = spark.createDataFrame(
            [(n, 100.0**n) for n in range(7)], "id int, value double"
        )
        fits = fit_kmeans(df, ["id"], [F.col("value")], [7, 8], starts=2)
        assert {k: fit.sizes for k, fit in fits.items()} == {7: [1] * 7}


class TestProfiles:
    SCHEMA = f"municipio_codigo int, {', '.join(f'{name} double' for name in FEATURES)}"

    def test_recovers_synthetic_clusters_and_labels_them_by_pressure(self, spark):
        rng = Random(2)
        clusters = {
            NAMES[0]: (100, 3, 9.0),
            NAMES[1]: (900, 4, -1.0),
            NAMES[2]: (100, 30, None),
        }
        rows = [
            (
                100 * cluster_id + n,
                size + rng.random(),
                stay + rng.random(),
                ratio,
                name,
            )
            for cluster_id, (name, (size, stay, ratio)) in enumerate(clusters.items())
            for n in range(20)
        ]
        df = spark.createDataFrame(rows, self.SCHEMA + ", planted string")
        assert (
            profiles.profile_municipalities(df).where("perfil = planted").count() == 60
        )

    def test_raises_with_only_two_distinct_feature_vectors(self, spark):
        df = spark.createDataFrame(
            [(n, float(n % 2), 1.0, 1.0) for n in range(9)], self.SCHEMA
        )
        with pytest.raises(ModelError):
            profiles.profile_municipalities(df)

    @PARAMETRIZE_DATA_DIRS
    def test_municipal_profiles_and_summary(self, spark, data_dir, lake):
        profiles_df = profiles.municipal_profiles(spark, data_dir, lake.base)
        assert_matches_sql(
            profiles_df.drop("cluster", "perfil"), data_dir, MODELLING_BASE
        )
        exported_df = read_csv_export(
            spark, lake.path(profiles.PROFILE_EXPORT), profiles_df.schema
        )
        assert to_sorted_rows(exported_df) == to_sorted_rows(profiles_df)

        pdf = profiles_df.toPandas()
        points = load_z_scores(data_dir).loc[pdf.municipio_codigo].values
        assert_well_clustered(points, pdf.cluster, 1.3)
        means = pdf.groupby("perfil")[FEATURES].mean().loc[NAMES]
        assert means.internacoes_por_leito.fillna(-math.inf).is_monotonic_decreasing

        summary = (
            profiles.profile_summary(spark, data_dir).toPandas().set_index("perfil")
        )
        assert summary.municipios.to_dict() == pdf.perfil.value_counts().to_dict()
        assert summary.sort_values("posicao").municipios.is_monotonic_decreasing
        np.testing.assert_allclose(
            summary.loc[NAMES].filter(like="_media"), means.round(1)
        )

    @PARAMETRIZE_DATA_DIRS
    def test_inertia_is_near_optimal_for_each_k(self, spark, data_dir):
        points = load_z_scores(data_dir).values
        fits = profiles.cluster_count_comparison(spark, data_dir).collect()
        assert [fit.k for fit in fits] == list(range(1, 9))
        assert fits[0].inertia == pytest.approx(3 * len(points))
        for fit in fits:
            assert 0.8 <= fit.inertia / compute_min_inertia(points, fit.k) <= 1.5
            assert fit.explained == pytest.approx(1 - fit.inertia / fits[0].inertia)
            assert (
                0
                < fit.k * fit.smallest
                <= fit.municipios
                == len(points)
                <= fit.k * fit.largest
            )

    @PARAMETRIZE_DATA_DIRS
    def test_facility_profiles_are_fitted_on_first_year(self, spark, data_dir, lake):
        result_df = profiles.facility_profile_transitions(spark, data_dir, lake.base)
        expected_sql = f"""SELECT cnes, ano, {", ".join(FEATURES)} FROM ({FACILITY_PRESSURE})
            WHERE ano IN (2023, 2024) AND leitos IS NOT NULL"""
        assert_matches_sql(
            result_df.drop("perfil", "perfil_anterior"), data_dir, expected_sql
        )

        pdf = result_df.toPandas()
        values = pdf[FEATURES].fillna(0).values
        is_first_year = (pdf.ano == 2023).values
        points = (values - values[is_first_year].mean(axis=0)) / values[
            is_first_year
        ].std(axis=0)
        assert_well_clustered(points[is_first_year], pdf.perfil[is_first_year], 1.5)
        model = ProfileModel.load(spark, lake.path(profiles.FACILITY_MODEL))
        labels = compute_squared_distances(points, np.array(model.centres)).argmin(
            axis=1
        )
        assert [model.names[label] for label in labels] == list(pdf.perfil)
        profile_lookup = {(row.cnes, row.ano): row.perfil for row in pdf.itertuples()}
        previous_profiles = [
            profile_lookup.get((row.cnes, row.ano - 1)) for row in pdf.itertuples()
        ]
        assert list(pdf.perfil_anterior) == previous_profiles


class TestVolume:
    @PARAMETRIZE_DATA_DIRS
    def test_importances_and_predictions_use_same_model(self, spark, data_dir):
        pdf = volume.volume_predictions(spark, data_dir).toPandas()
        test = pdf[pdf.held_out]
        train = pdf[~pdf.held_out]
        assert len(pdf) == run_sql(data_dir, MODELLING_BASE).num_rows
        assert len(test) == math.ceil(len(pdf) / 5)
        y_train = train.total_internacoes
        assert pdf.predicted.between(y_train.min(), y_train.max()).all()
        assert (
            train.residual.abs().mean()
            <= 0.75 * (y_train - y_train.mean()).abs().mean()
        )

        importances = (
            volume.volume_drivers(spark, data_dir).orderBy("posicao").toPandas()
        )
        assert set(importances.feature) == set(volume.VOLUME_FEATURES)
        assert importances.importance.is_monotonic_decreasing
        assert importances.importance.sum() == pytest.approx(1, abs=0.002)
        r2 = 1 - (test.residual**2).mean() / test.total_internacoes.var(ddof=0)
        expected_metrics = [r2, test.residual.abs().mean(), len(train), len(test)]
        np.testing.assert_allclose(
            importances[["r2", "mae", "train_rows", "test_rows"]],
            [expected_metrics] * 4,
        )

    def test_requires_at_least_two_municipalities(self, spark, land):
        rows = [
            make_admission(),
            make_admission(munic_mov="2"),
            make_admission(munic_mov="2"),
        ]
        with pytest.raises(ModelError):
            volume.volume_drivers(
                spark, land(admissions=rows[:1], beds=[make_bed_report()])
            )
        importances_df = volume.volume_drivers(
            spark, land(admissions=rows, beds=[make_bed_report()])
        )
        assert_rows_equal(
            importances_df.drop("feature", "posicao"), [(0.0, None, 1.0, 1, 1)] * 4
        )

    def test_cross_validation_outperforms_mean_baseline(
        self, spark, medium_dir, caplog
    ):
        with caplog.at_level(logging.INFO, "careflow"):
            result_df = volume.volume_cross_validation(spark, medium_dir)
        assert caplog.text.count("mean absolute error") == 5
        expected_sql = f"""SELECT uf, ano, municipio_codigo, total_internacoes
            FROM ({NATIONAL_CARE_PRESSURE}) WHERE leitos_existentes_total IS NOT NULL"""
        assert_matches_sql(
            result_df.drop("fold", "predicted", "baseline"), medium_dir, expected_sql
        )

        pdf = result_df.toPandas()
        assert (pdf.groupby("municipio_codigo").fold.nunique() == 1).all()
        for fold, held_out in pdf.groupby("fold"):
            y_train = pdf.total_internacoes[pdf.fold != fold]
            np.testing.assert_allclose(held_out.baseline, y_train.mean())
            assert held_out.predicted.between(y_train.min(), y_train.max()).all()
        mae = (
            pdf[["predicted", "baseline"]]
            .sub(pdf.total_internacoes, axis=0)
            .abs()
            .mean()
        )
        assert mae.predicted <= 0.85 * mae.baseline

    def test_cross_validation_predicts_null_for_single_municipality(self, spark, land):
        data_dir = land(admissions=[make_admission()], beds=[make_bed_report()])
        result_df = volume.volume_cross_validation(spark, data_dir)
        assert_rows_equal(result_df, [("SP", 2024, 350010, 1, 0, None, None)])


class TestAdmissionModels:
    def test_long_stay_risk_auc_and_calibration_on_holdout_year(
        self, spark, large_dir, caplog
    ):
        with caplog.at_level(logging.INFO, "careflow"):
            pdf = (
                admission_models.long_stay_risk(spark, large_dir).toArrow().to_pandas()
            )
        auc = compute_exact_roc_auc(pdf.long_stay, pdf.risk)
        assert auc >= 0.7
        assert 0.5 <= pdf.risk.mean() / pdf.long_stay.mean() <= 2
        assert float(caplog.messages[-1].split()[-1]) == pytest.approx(auc, abs=1e-3)

    def test_amount_model_outperforms_previous_year_median(self, spark, medium_dir):
        pdf = admission_models.admission_amount_model(spark, medium_dir).toPandas()
        median_sql = (
            f"SELECT median(valor_total) FROM ({VALID_ADMISSIONS}) WHERE ano = 2023"
        )
        ((median,),) = to_sorted_rows(run_sql(medium_dir, median_sql))
        mae = (pdf.valor_total - pdf.predicted).abs().mean()
        assert mae <= 0.8 * (pdf.valor_total - median).abs().mean()

    def test_scores_every_valid_admission_in_dirty_data(self, spark, rough_dir):
        from_clause = f"FROM ({VALID_ADMISSIONS}) WHERE ano = 2024"
        risks_df = admission_models.long_stay_risk(spark, rough_dir)
        select_list = (
            "n_aih, cnes_text AS cnes, diag_princ, dias_permanencia > 90 AS long_stay"
        )
        assert_matches_sql(
            risks_df.drop("risk"), rough_dir, f"SELECT {select_list} {from_clause}"
        )
        assert risks_df.toPandas().risk.between(0, 1).all()

        amounts_df = admission_models.admission_amount_model(spark, rough_dir)
        select_list = "n_aih, diag_princ, dias_permanencia, valor_total"
        assert_matches_sql(
            amounts_df.drop("predicted"),
            rough_dir,
            f"SELECT {select_list} {from_clause}",
        )
        assert (
            amounts_df.toPandas().predicted.between(0, math.inf, inclusive="left").all()
        )

    @pytest.mark.parametrize(
        "job, wanted",
        [
            (admission_models.long_stay_risk, 0),
            (admission_models.admission_amount_model, 100),
        ],
    )
    def test_no_data_leakage_from_scored_year(self, spark, land, job, wanted):
        holdout_rows = [make_admission(dias_perm="200", val_tot="90000.00")] * 50
        scored_df = job(
            spark, land(admissions=[make_admission(ano_cmpt="2023")] * 5 + holdout_rows)
        )
        assert [row[-1] for row in scored_df.collect()] == pytest.approx(
            [wanted] * 50, abs=1e-6
        )


class TestForecast:
    SCHEMA = "municipio_codigo int, competencia int, actual bigint"

    def test_captures_seasonality_and_ignores_data_after_cutoff(self, spark):
        periods = [
            year * 100 + month for year in range(2020, 2025) for month in range(1, 13)
        ]
        rows = [
            (n, p, n * (200 if p % 100 == 12 else 100))
            for n in (1, 2)
            for p in periods[:-3]
        ]
        history_only_df = forecast_demand(
            spark.createDataFrame(rows, self.SCHEMA), 202409, 3
        )
        forecasts = dict(
            to_sorted_rows(
                history_only_df.where("municipio_codigo = 1")["competencia", "forecast"]
            )
        )
        assert forecasts == pytest.approx(
            {202410: 100, 202411: 100, 202412: 200}, rel=0.1
        )

        future_rows = [(1, 202410, 10**6), (3, 202411, 5)]
        with_future_df = forecast_demand(
            spark.createDataFrame(rows + future_rows, self.SCHEMA), 202409, 3
        )
        assert_rows_equal(
            with_future_df.drop("actual"),
            to_sorted_rows(history_only_df.drop("actual")),
        )

    @PARAMETRIZE_DATA_DIRS
    def test_error_is_within_tolerance_of_mean_baseline(self, spark, data_dir):
        result_df = monthly_demand_forecast(spark, data_dir)
        expected_sql = f"""
        WITH counts AS (
            SELECT municipio_codigo, competencia, count(*) AS actual FROM ({VALID_ADMISSIONS})
            WHERE municipio_codigo IS NOT NULL GROUP BY ALL
        )
        SELECT municipio_codigo, competencia, actual, baseline FROM (
            SELECT municipio_codigo, avg(actual) AS baseline,
                unnest([202410, 202411, 202412]) AS competencia
            FROM counts c WHERE c.competencia <= 202409 GROUP BY municipio_codigo
        ) LEFT JOIN counts USING (municipio_codigo, competencia)"""
        assert_matches_sql(result_df.drop("forecast"), data_dir, expected_sql)
        pdf = result_df.toPandas()
        assert pdf.forecast.between(0, math.inf, inclusive="left").all()
        errors = pdf[["forecast", "baseline"]].sub(pdf.actual, axis=0).abs().sum()
        assert errors.forecast <= 1.25 * errors.baseline


class TestWholeAnalysis:
    def test_summary_metrics_match_written_outputs(self, spark, medium_dir, lake):
        (summary,) = run.analysis_full_run(spark, medium_dir, lake.base).collect()
        admissions = run_sql(medium_dir, SILVER_ADMISSIONS).to_pandas()
        modelling_base = run_sql(medium_dir, MODELLING_BASE).to_pandas()
        assert summary[:5] == (
            len(admissions),
            (admissions.dias_permanencia > 90).sum(),
            admissions.mes_competencia.mode()[0],
            modelling_base.internacoes_por_leito.max(),
            len(modelling_base),
        )
        exported_df = spark.read.csv(lake.path(profiles.PROFILE_EXPORT), header=True)
        for output_df in (exported_df, lake.read(run.PROFILE_CHART)):
            profile_counts = output_df.toPandas().perfil.value_counts()[NAMES]
            assert tuple(profile_counts) == summary[5:8]
        top_row = lake.read(run.IMPORTANCE_CHART).where("posicao = 1").first()
        assert (top_row.r2, top_row.mae, top_row.feature) == summary[8:]
        charts = (run.SEASONALITY_CHART, run.RANKING_CHART, run.STAY_CHART)
        assert [lake.read(chart).count() for chart in charts] == [4, 15, 30]

    def test_raises_when_layers_are_missing(self, spark, lake):
        with pytest.raises(MissingDataError):
            run.run_analysis(spark, lake.base)
