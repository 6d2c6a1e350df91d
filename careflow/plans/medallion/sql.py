"""DuckDB reference queries for the expected output of the medallion jobs in the default scope."""

from careflow.plans.inputs_sql import (
    ADMISSION_IN_SCOPE,
    AMOUNT_SUM,
    BED_FILE_REPORTS,
    BED_REPORT_IN_SCOPE,
    BED_REPORTS,
    ACCEPTED_RECORDS,
    SOURCE_COLUMNS,
    VALID_ADMISSIONS,
    parse_int_sql,
)

BRONZE_ADMISSIONS = (
    f"SELECT {SOURCE_COLUMNS} FROM admissions WHERE {ADMISSION_IN_SCOPE}"
)

MONTHLY_FILES = r"""
SELECT min(file_path) FROM admissions
WHERE regexp_matches(file_path, '(^|/)RDSP24(02|06|08|12)\.parquet$')
GROUP BY string_split(file_path, '/')[-1]
"""

BRONZE_ADMISSIONS_MONTHLY_FILES = f"""
SELECT file_path, {SOURCE_COLUMNS} FROM admissions
WHERE {ADMISSION_IN_SCOPE} AND file_path IN ({MONTHLY_FILES})
"""

BRONZE_FACILITIES = f"""
SELECT feed_id, page_no, record_no, cnes AS codigo_cnes, municipio_codigo AS codigo_municipio,
    nome_fantasia
FROM ({ACCEPTED_RECORDS}) WHERE codigo_uf = 35
"""

BRONZE_BEDS = f"""
SELECT * EXCLUDE (file_id, fetched_at) FROM ({BED_FILE_REPORTS}) WHERE {BED_REPORT_IN_SCOPE}
"""

SILVER_COLUMNS = """cnes, municipio_residencia, municipio_codigo AS municipio_estabelecimento,
    data_internacao, data_saida, dias_permanencia, valor_total, idade, sexo,
    diag_princ AS diagnostico_principal, ano_cmpt AS ano_competencia, mes_cmpt AS mes_competencia"""

SILVER_ADMISSIONS = (
    f"SELECT {SILVER_COLUMNS} FROM ({VALID_ADMISSIONS}) WHERE {ADMISSION_IN_SCOPE}"
)


def _facility_capacity_sql(bed_reports: str) -> str:
    return f"""
    SELECT {parse_int_sql("r.cnes")} AS cnes,
        min(nome_estabelecimento) AS nome_estabelecimento, min(municipio) AS municipio_nome,
        round(avg(leitos_existentes)) AS leitos_existentes_media,
        round(avg(leitos_sus)) AS leitos_sus_media,
        round(avg(uti_total_exist)) AS uti_existentes_media,
        round(avg(uti_total_sus)) AS uti_sus_media,
        count(*) AS meses_com_dado
    FROM ({bed_reports}) r GROUP BY 1
    """


FACILITY_CAPACITY = _facility_capacity_sql(f"FROM beds WHERE {BED_REPORT_IN_SCOPE}")

FACILITY_ATTRIBUTES = f"""
SELECT cnes, nome_fantasia, municipio_codigo, bairro, possui_hospitalar, possui_centro_cirurgico,
    latitude, longitude
FROM ({ACCEPTED_RECORDS}) WHERE codigo_uf = 35
"""

FACILITY_CROSSWALK = f"""
SELECT DISTINCT cnes, municipio_estabelecimento AS municipio_codigo FROM ({SILVER_ADMISSIONS})
WHERE cnes IS NOT NULL AND municipio_codigo IS NOT NULL
"""

MONTHLY_SEASONALITY = f"""
SELECT mes_cmpt AS mes_competencia, count(*) AS total_internacoes,
    round(sum(dias_permanencia) / total_internacoes, 1) AS permanencia_media_dias,
    round({AMOUNT_SUM} / total_internacoes, 2) AS valor_medio_aih,
    {AMOUNT_SUM} AS valor_total_periodo
FROM ({VALID_ADMISSIONS}) WHERE {ADMISSION_IN_SCOPE} GROUP BY mes_cmpt
"""

MUNICIPAL_VOLUME = f"""
SELECT municipio_codigo, count(*) AS total_internacoes,
    round(sum(dias_permanencia) / total_internacoes, 1) AS permanencia_media_dias,
    round(sum(idade) / count(idade), 1) AS idade_media,
    round({AMOUNT_SUM} / total_internacoes, 2) AS valor_medio_aih,
    count(DISTINCT cnes) AS estabelecimentos_distintos
FROM ({VALID_ADMISSIONS}) WHERE {ADMISSION_IN_SCOPE} AND municipio_codigo IS NOT NULL
GROUP BY municipio_codigo
"""


def _municipal_capacity_sql(facility_capacity: str) -> str:
    return f"""
    SELECT municipio_codigo, sum(leitos_existentes_media) AS leitos_existentes_total,
        sum(leitos_sus_media) AS leitos_sus_total,
        sum(uti_existentes_media) AS uti_existentes_total, count(*) AS estabelecimentos_com_leito
    FROM ({FACILITY_CROSSWALK}) JOIN ({facility_capacity}) USING (cnes) GROUP BY ALL
    """


def _care_pressure_sql(capacity: str) -> str:
    return f"""
    SELECT municipio_codigo, total_internacoes, permanencia_media_dias, estabelecimentos_distintos,
        leitos_existentes_total, leitos_sus_total,
        round(total_internacoes / nullif(leitos_existentes_total, 0), 2) AS internacoes_por_leito
    FROM ({MUNICIPAL_VOLUME}) LEFT JOIN ({capacity}) USING (municipio_codigo)
    """


MUNICIPAL_CAPACITY = _municipal_capacity_sql(FACILITY_CAPACITY)
CARE_PRESSURE = _care_pressure_sql(MUNICIPAL_CAPACITY)

GOLD_EXTERNAL_TABLE = f"""
SELECT (row_number() OVER (ORDER BY total_internacoes DESC, municipio_codigo))::INT AS posicao,
    municipio_codigo, total_internacoes, leitos_existentes_total, internacoes_por_leito
FROM ({CARE_PRESSURE}) QUALIFY posicao <= 5
"""

_CAPACITY_FROM_FILES = _facility_capacity_sql(BRONZE_BEDS)

MEDALLION_FULL_RUN = _care_pressure_sql(_municipal_capacity_sql(_CAPACITY_FROM_FILES))

MEDALLION_MONTHLY_FILES_RUN = f"""
WITH chosen AS (FROM admissions WHERE file_path IN ({MONTHLY_FILES}))
FROM (WITH admissions AS (FROM chosen) {MEDALLION_FULL_RUN})
"""

# Reference query for each table written by a full run, keyed by (layer, table name).
STORED_TABLES = {
    ("bronze", "sih"): BRONZE_ADMISSIONS,
    ("bronze", "cnes"): BRONZE_FACILITIES,
    ("bronze", "leitos"): BRONZE_BEDS,
    ("silver", "internacoes"): SILVER_ADMISSIONS,
    ("silver", "capacidade_estabelecimento"): _CAPACITY_FROM_FILES,
    ("silver", "estabelecimentos_enriquecido"): FACILITY_ATTRIBUTES,
    ("silver", "crosswalk_cnes_municipio"): FACILITY_CROSSWALK,
    ("gold", "sazonalidade_mensal"): MONTHLY_SEASONALITY,
    ("gold", "volume_por_municipio"): MUNICIPAL_VOLUME,
    ("gold", "capacidade_por_municipio"): _municipal_capacity_sql(_CAPACITY_FROM_FILES),
    ("gold", "indicador_capacidade_municipio"): MEDALLION_FULL_RUN,
}

SILVER_LAYER_RERUN = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT cnes) AS facilities,
        count(*) - count(cnes) AS null_cnes_rows
    FROM ({query})
    """ for (layer, name), query in STORED_TABLES.items() if layer == "silver")

GOLD_LAYER_RERUN = f"""
SELECT 'indicador_capacidade_municipio' AS table_name, count(*) AS row_count,
    sum(total_internacoes)::BIGINT AS total_internacoes,
    sum(leitos_existentes_total) AS leitos_existentes_total
FROM ({CARE_PRESSURE})
UNION ALL SELECT 'sazonalidade_mensal', count(*), sum(total_internacoes)::BIGINT, NULL
FROM ({MONTHLY_SEASONALITY})
UNION ALL SELECT 'volume_por_municipio', count(*), sum(total_internacoes)::BIGINT, NULL
FROM ({MUNICIPAL_VOLUME})
UNION ALL SELECT 'capacidade_por_municipio', count(*), NULL, sum(leitos_existentes_total)
FROM ({MUNICIPAL_CAPACITY})
"""

NATIONAL_SILVER_BACKFILL = f"""
SELECT uf, competencia, count(*) AS row_count, sum(dias_permanencia)::BIGINT AS total_dias,
    {AMOUNT_SUM} AS valor_total,
    min(data_internacao) AS first_admission, max(data_internacao) AS last_admission
FROM ({VALID_ADMISSIONS}) JOIN states USING (codigo_uf)
WHERE competencia IS NOT NULL GROUP BY ALL
"""

NATIONAL_CARE_PRESSURE = f"""
WITH counted AS (
    FROM ({VALID_ADMISSIONS}) JOIN states USING (codigo_uf)
    WHERE competencia IS NOT NULL AND municipio_codigo IS NOT NULL
), demand AS (
    SELECT uf, ano, municipio_codigo, count(*) AS total_internacoes,
        round(sum(dias_permanencia) / count(*), 1) AS permanencia_media_dias,
        count(DISTINCT cnes) AS estabelecimentos_distintos
    FROM counted GROUP BY ALL
), facilities AS (
    SELECT uf, comp // 100 AS ano, cnes, round(avg(leitos_existentes)) AS beds,
        round(avg(leitos_sus)) AS public_beds
    FROM ({BED_REPORTS}) WHERE comp % 100 BETWEEN 1 AND 12 GROUP BY ALL
), capacity AS (
    SELECT uf, ano, municipio_codigo, sum(beds) AS leitos_existentes_total,
        sum(public_beds) AS leitos_sus_total
    FROM (SELECT DISTINCT uf, ano, municipio_codigo, cnes FROM counted)
    JOIN facilities USING (uf, ano, cnes) GROUP BY ALL
), ratios AS (
    SELECT *,
        round(total_internacoes / nullif(leitos_existentes_total, 0), 2) AS internacoes_por_leito
    FROM demand LEFT JOIN capacity USING (uf, ano, municipio_codigo)
)
SELECT *, CASE WHEN internacoes_por_leito IS NOT NULL THEN
    rank() OVER (PARTITION BY uf, ano ORDER BY internacoes_por_leito DESC) END::INT AS posicao
FROM ratios
"""
