"""DuckDB reference queries for each stream's expected output once all input is processed."""

from careflow.plans.inputs_sql import (
    AMOUNT_SUM,
    BED_REPORTS,
    IS_VALID_PERIOD,
    ACCEPTED_RECORDS,
    LANDING_DATE,
    MONTHLY_BEDS,
    SOURCE_COLUMNS,
    VALID_ADMISSIONS,
)
from careflow.plans.medallion.sql import CARE_PRESSURE, SILVER_COLUMNS
from careflow.plans.upkeep.sql import BY_FALLING_COUNTS

STREAM_SILVER_ADMISSIONS = (
    f"SELECT n_aih, file_path, {SILVER_COLUMNS} FROM ({VALID_ADMISSIONS})"
)

STREAM_ADMISSION_DEDUP = f"SELECT DISTINCT n_aih, {SOURCE_COLUMNS} FROM admissions"

STREAM_MONTHLY_TOTALS = f"""
SELECT codigo_uf, competencia, count(*) AS total_internacoes,
    avg(dias_permanencia) AS permanencia_media_dias, {AMOUNT_SUM} / count(*) AS valor_medio_aih,
    {AMOUNT_SUM} AS valor_total_periodo
FROM ({VALID_ADMISSIONS}) WHERE codigo_uf IS NOT NULL AND competencia IS NOT NULL GROUP BY ALL
"""

STREAM_CARE_PRESSURE = CARE_PRESSURE

STREAM_ADMISSION_WINDOWS = f"""
SELECT municipio_codigo, window_start, window_start + 28 AS window_end,
    count(*) AS total_internacoes, sum(dias_permanencia)::BIGINT AS total_dias
FROM (
    SELECT *, data_internacao - unnest(range(28))::INT AS window_start FROM ({VALID_ADMISSIONS})
    WHERE data_internacao BETWEEN DATE '2000-01-01' AND {LANDING_DATE}
) WHERE municipio_codigo IS NOT NULL AND isodow(window_start) = 1 GROUP BY ALL
"""

STREAM_CAPACITY_ALERTS = f"""
SELECT cnes, competencia, leitos, min(landed_at) AS alert_at, min(so_far) AS internacoes_at_alert
FROM (
    SELECT *, count(*) OVER (PARTITION BY cnes, competencia ORDER BY landed_at) AS so_far
    FROM ({VALID_ADMISSIONS}) JOIN ({MONTHLY_BEDS}) USING (cnes, competencia)
) WHERE leitos > 0 AND so_far > leitos GROUP BY ALL
"""

STREAM_CURRENT_CAPACITY = f"""
SELECT cnes, comp, leitos_existentes, leitos_sus, uti_total_exist, uti_total_sus,
    (count(DISTINCT comp) OVER (PARTITION BY cnes))::INT AS months_reported
FROM ({BED_REPORTS}) WHERE cnes IS NOT NULL AND {IS_VALID_PERIOD}
QUALIFY row_number() OVER (PARTITION BY cnes ORDER BY comp DESC, {BY_FALLING_COUNTS}) = 1
"""

STREAM_FACILITY_FEEDS = f"""
SELECT feed_id, page_no, record_no, codigo_uf, cnes AS codigo_cnes,
    municipio_codigo AS codigo_municipio, nome_fantasia
FROM ({ACCEPTED_RECORDS})
"""
