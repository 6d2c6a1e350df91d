"""DuckDB reference queries for the analysis jobs that have exact, deterministic results."""

from careflow.plans.inputs_sql import VALID_ADMISSIONS
from careflow.plans.medallion.sql import (
    CARE_PRESSURE,
    MONTHLY_SEASONALITY,
    NATIONAL_CARE_PRESSURE,
    SILVER_ADMISSIONS,
)

SEASONALITY_SERIES = f"""
SELECT mes_competencia, (row_number() OVER (ORDER BY mes_competencia))::INT AS posicao,
    CASE mes_competencia WHEN '02' THEN 'Fev' WHEN '06' THEN 'Jun' WHEN '08' THEN 'Ago'
        WHEN '12' THEN 'Dez' END AS mes_label,
    total_internacoes, format('{{:t.}}', total_internacoes) AS total_label
FROM ({MONTHLY_SEASONALITY})
"""

PRESSURE_RANKING = f"""
SELECT (row_number() OVER (ORDER BY internacoes_por_leito DESC, municipio_codigo))::INT AS posicao,
    municipio_codigo, internacoes_por_leito, total_internacoes
FROM ({CARE_PRESSURE}) WHERE internacoes_por_leito IS NOT NULL QUALIFY posicao <= 15
"""

INDICATOR_CORRELATIONS = f"""
WITH readings AS (
    UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM ({CARE_PRESSURE}))
    ON COLUMNS(* EXCLUDE (municipio_codigo)) INTO NAME measure VALUE reading
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS municipios,
    CASE WHEN min(a.reading) < max(a.reading) AND min(b.reading) < max(b.reading)
        THEN corr(a.reading, b.reading) END AS correlation
FROM readings a JOIN readings b USING (municipio_codigo) WHERE a.measure < b.measure GROUP BY ALL
"""

PRESSURE_WITH_POPULATION = f"""
SELECT p.municipio_codigo, coalesce(nome, p.municipio_codigo::VARCHAR) AS rotulo, populacao,
    total_internacoes, internacoes_por_leito,
    CASE WHEN populacao > 0 THEN 1000 * total_internacoes / populacao END AS internacoes_por_mil,
    CASE WHEN populacao > 0 THEN 1000 * leitos_existentes_total / populacao END AS leitos_por_mil
FROM ({CARE_PRESSURE}) p
LEFT JOIN municipalities m ON m.municipio_codigo = p.municipio_codigo::VARCHAR
"""

STAY_HISTOGRAM_BY_STATE = f"""
WITH stays AS (
    SELECT codigo_uf, list(least(dias_permanencia, 59)) AS days FROM ({VALID_ADMISSIONS})
    WHERE codigo_uf IS NOT NULL GROUP BY ALL
)
SELECT codigo_uf, bin, 2 * bin - 2 AS lower_edge, 2 * bin AS upper_edge,
    len(list_filter(days, lambda stay: stay // 2 + 1 = bin)) AS frequency,
    frequency / len(days) AS share
FROM (SELECT *, unnest(range(1, 31))::INT AS bin FROM stays)
"""

_STAY_FIGURES = """n AS total_internacoes, days[1] AS minimo, days[(n + 1) // 2] AS mediana,
    days[(9 * n + 9) // 10] AS p90, days[(99 * n + 99) // 100] AS p99, days[n] AS maximo,
    len(list_filter(days, lambda stay: stay > 90)) AS internacoes_longa_permanencia"""

STAY_SUMMARY_EXACT = f"""
SELECT {_STAY_FIGURES}
FROM (SELECT count(*) AS n, list_sort(list(dias_permanencia)) AS days FROM ({SILVER_ADMISSIONS}))
"""

STAY_QUANTILES_BY_MUNICIPALITY = f"""
SELECT municipio_codigo, {_STAY_FIGURES}
FROM (
    SELECT municipio_codigo, count(*) AS n, list_sort(list(dias_permanencia)) AS days
    FROM ({VALID_ADMISSIONS}) WHERE municipio_codigo IS NOT NULL GROUP BY ALL
)
"""

LONG_STAYS_BY_DIAGNOSIS = f"""
SELECT *, long_stays / total_internacoes AS long_stay_rate,
    long_stays / nullif(sum(long_stays) OVER (), 0) AS share_of_long_stays
FROM (
    SELECT nullif(upper(regexp_extract(diag_princ, '^ *([A-Za-z])', 1)), '') AS grupo,
        count(*) AS total_internacoes, count(*) FILTER (dias_permanencia > 90) AS long_stays,
        sum(if(dias_permanencia > 90, dias_permanencia, 0))::BIGINT AS long_stay_days
    FROM ({VALID_ADMISSIONS}) GROUP BY ALL
)
"""

MODELLING_BASE = (
    f"SELECT * FROM ({CARE_PRESSURE}) WHERE leitos_existentes_total IS NOT NULL"
)


def _z_score(feature: str) -> str:
    value = f"coalesce({feature}, 0)"
    return f"coalesce(({value} - avg({value}) OVER ()) / nullif(stddev_pop({value}) OVER (), 0), 0)"


MODELLING_FEATURES = f"""
SELECT municipio_codigo, total_internacoes, permanencia_media_dias, internacoes_por_leito,
    {_z_score("total_internacoes")} AS z_internacoes,
    {_z_score("permanencia_media_dias")} AS z_permanencia,
    {_z_score("internacoes_por_leito")} AS z_pressao
FROM ({MODELLING_BASE})
"""

VOLUME_BASELINE_SCORES = f"""
SELECT uf, ano, count(*) AS municipios, sum(actual) / sum(beds) AS rate,
    avg(abs(actual - predicted)) AS mae,
    1 - sum((actual - predicted) ^ 2) / nullif(sum((actual - mean) ^ 2), 0) AS r2
FROM (
    SELECT uf, ano, total_internacoes AS actual, leitos_existentes_total AS beds,
        beds * sum(actual) OVER scope / sum(beds) OVER scope AS predicted,
        avg(actual) OVER scope AS mean
    FROM ({NATIONAL_CARE_PRESSURE}) WHERE beds > 0 WINDOW scope AS (PARTITION BY uf, ano)
) GROUP BY ALL
"""
