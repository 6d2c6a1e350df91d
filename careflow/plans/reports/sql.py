"""DuckDB reference queries for the reports that have exact results."""

from careflow.plans.inputs_sql import (
    AMOUNT_SUM,
    BED_REPORTS,
    IS_VALID_PERIOD,
    MONTHLY_BEDS,
    VALID_ADMISSIONS,
)
from careflow.plans.medallion.sql import FACILITY_CAPACITY, SILVER_ADMISSIONS

FACILITY_PRESSURE = f"""
SELECT *, CASE WHEN leitos > 0 THEN total_internacoes / leitos END AS internacoes_por_leito,
    CASE WHEN leitos_sus > 0 THEN total_internacoes / leitos_sus END AS internacoes_por_leito_sus
FROM (
    SELECT cnes, ano, count(*) AS total_internacoes, avg(dias_permanencia) AS permanencia_media_dias
    FROM ({VALID_ADMISSIONS}) WHERE cnes IS NOT NULL AND ano IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT cnes, comp // 100 AS ano, round(avg(leitos_existentes)) AS leitos,
        round(avg(leitos_sus)) AS leitos_sus
    FROM ({BED_REPORTS}) WHERE comp % 100 BETWEEN 1 AND 12 GROUP BY ALL
) USING (cnes, ano)
"""

APPORTIONED_CARE_PRESSURE = f"""
SELECT *,
    CASE WHEN leitos_existentes_total > 0 THEN total_internacoes / leitos_existentes_total END
        AS internacoes_por_leito,
    CASE WHEN leitos_rateados > 0 THEN total_internacoes / leitos_rateados END AS pressao_rateada
FROM (
    SELECT municipio_codigo, sum(here)::BIGINT AS total_internacoes,
        sum(leitos_existentes_media) AS leitos_existentes_total,
        sum(leitos_existentes_media * here / anywhere) AS leitos_rateados
    FROM (
        SELECT municipio_estabelecimento AS municipio_codigo, cnes, count(*) AS here,
            sum(count(*)) OVER (PARTITION BY cnes) AS anywhere
        FROM ({SILVER_ADMISSIONS}) WHERE municipio_estabelecimento IS NOT NULL GROUP BY 1, 2
    ) LEFT JOIN ({FACILITY_CAPACITY}) USING (cnes) GROUP BY ALL
)
"""

MONTHLY_PRESSURE_TREND = f"""
WITH months AS (
    SELECT municipio_codigo, competencia, sum(n)::BIGINT AS total_internacoes,
        sum(b.leitos)::BIGINT AS leitos,
        CASE WHEN sum(b.leitos) > 0 THEN sum(n) / sum(b.leitos) END AS internacoes_por_leito
    FROM (
        SELECT municipio_codigo, competencia, cnes, count(*) AS n FROM ({VALID_ADMISSIONS})
        WHERE municipio_codigo IS NOT NULL AND competencia IS NOT NULL GROUP BY ALL
    ) LEFT JOIN ({MONTHLY_BEDS}) b USING (cnes, competencia) GROUP BY ALL
)
SELECT now.*, m.internacoes_por_leito AS previous_month, y.internacoes_por_leito AS previous_year
FROM months now
LEFT JOIN months m ON m.municipio_codigo = now.municipio_codigo
    AND m.competencia = now.competencia - if(now.competencia % 100 = 1, 89, 1)
LEFT JOIN months y ON y.municipio_codigo = now.municipio_codigo
    AND y.competencia = now.competencia - 100
"""

BED_OCCUPANCY = f"""
WITH nights AS (
    SELECT cnes, night, (year(night) * 100 + month(night))::INT AS competencia, count(*) AS patients
    FROM (
        SELECT cnes, data_internacao + unnest(range(dias_permanencia))::INT AS night
        FROM ({VALID_ADMISSIONS})
        WHERE cnes IS NOT NULL AND data_saida - data_internacao = dias_permanencia
    ) GROUP BY ALL
)
SELECT cnes, competencia AS comp, sum(patients)::BIGINT AS patient_nights,
    max(patients) AS peak_patients, leitos,
    CASE WHEN leitos > 0 THEN sum(patients) / (leitos * day(last_day(min(night)))) END AS occupancy,
    CASE WHEN leitos > 0 THEN count(*) FILTER (patients > leitos) END::INT AS nights_over_capacity
FROM nights LEFT JOIN ({MONTHLY_BEDS}) USING (cnes, competencia) GROUP BY cnes, competencia, leitos
"""

BED_PANEL_FILLED = f"""
WITH reports AS (
    SELECT cnes, comp, make_date(comp // 100, comp % 100, 1) AS month,
        max(leitos_existentes) AS leitos_existentes
    FROM ({BED_REPORTS}) WHERE cnes IS NOT NULL AND {IS_VALID_PERIOD} AND leitos_existentes >= 0
    GROUP BY cnes, comp
), panel AS (
    SELECT cnes, unnest(generate_series(min(month), DATE '2024-12-01', INTERVAL 1 MONTH)) AS month
    FROM reports GROUP BY cnes
)
SELECT p.cnes, strftime(p.month, '%Y%m')::INT AS comp, leitos_existentes, r.comp AS source_comp,
    date_diff('month', r.month, p.month)::INT AS months_stale
FROM panel p ASOF JOIN reports r ON p.cnes = r.cnes AND p.month >= r.month
"""

STATE_SEASONALITY = f"""
WITH months AS (
    SELECT codigo_uf, ano, competencia, count(*) AS n FROM ({VALID_ADMISSIONS})
    WHERE codigo_uf IS NOT NULL AND competencia IS NOT NULL GROUP BY ALL
)
SELECT m.codigo_uf, m.competencia, m.n AS total_internacoes,
    m.n / avg(m.n) OVER whole_year AS seasonal_index,
    (sum(m.n) OVER (whole_year ORDER BY m.competencia))::BIGINT AS year_to_date,
    m.n / earlier.n AS growth_factor
FROM months m LEFT JOIN months earlier
    ON earlier.codigo_uf = m.codigo_uf AND earlier.competencia = m.competencia - 100
WINDOW whole_year AS (PARTITION BY m.codigo_uf, m.ano)
"""

DASHBOARD_CUBE = f"""
SELECT grouping(codigo_uf, ano_cmpt, sexo, age_band)::INT AS totalled,
    codigo_uf, ano_cmpt, sexo, age_band, count(*) AS total_internacoes,
    avg(dias_permanencia) AS permanencia_media_dias, {AMOUNT_SUM} AS valor_total,
    count(DISTINCT cnes) AS estabelecimentos_distintos
FROM (
    SELECT *, CASE WHEN idade >= 0 THEN least(idade // 10 * 10, 80) END AS age_band
    FROM ({VALID_ADMISSIONS})
) GROUP BY CUBE (codigo_uf, ano_cmpt, sexo, age_band) HAVING count(*) > 0
"""

_DEMAND_PAIRS = f"""
SELECT municipio_codigo, diagnostico, count(*) AS n, avg(dias_permanencia) AS stay
FROM ({VALID_ADMISSIONS}) WHERE municipio_codigo IS NOT NULL AND diagnostico IS NOT NULL
GROUP BY ALL
"""

TOP_DIAGNOSES_BY_MUNICIPALITY = f"""
SELECT municipio_codigo, (row_number() OVER (place ORDER BY n DESC, diagnostico))::INT AS posicao,
    diagnostico, n AS total_internacoes, n / sum(n) OVER place AS share,
    stay AS permanencia_media_dias
FROM ({_DEMAND_PAIRS}) WINDOW place AS (PARTITION BY municipio_codigo) QUALIFY posicao <= 5
"""

FREQUENT_DEMAND_PAIRS = f"""
SELECT municipio_codigo, diagnostico, n AS estimated_rows, (sum(n) OVER ())::BIGINT AS total_rows
FROM ({_DEMAND_PAIRS}) QUALIFY n >= 0.001 * total_rows
"""

CASE_MIX_ADJUSTED_STAY = f"""
SELECT cnes, count(*) AS total_internacoes, sum(dias_permanencia)::BIGINT AS observed_days,
    sum(expected) AS expected_days, observed_days / nullif(expected_days, 0) AS stay_ratio
FROM (
    SELECT *, avg(dias_permanencia) OVER (PARTITION BY diagnostico) AS expected
    FROM ({VALID_ADMISSIONS})
) WHERE cnes IS NOT NULL GROUP BY cnes
"""

AMOUNT_OUTLIERS = f"""
WITH billed AS ({VALID_ADMISSIONS}), medians AS (
    SELECT diagnostico, list_sort(list(valor_total))[(count(*) + 1) // 2] AS median_amount
    FROM billed GROUP BY diagnostico
)
SELECT n_aih, cnes, diagnostico, dias_permanencia, valor_total, median_amount,
    valor_total / median_amount AS multiple
FROM billed JOIN medians USING (diagnostico)
WHERE median_amount > 0 AND valor_total > 4 * median_amount
"""
