"""DuckDB reference queries that compute the final state of each incremental table as a full load."""

from careflow.plans.inputs_sql import (
    AMOUNT_SUM,
    BED_FILE_REPORTS,
    BED_REPORTS,
    REGISTRY_RECORDS,
    VALID_ADMISSIONS,
    parse_int_sql,
)

ADMISSION_CORRECTIONS_UPSERT = """
SELECT n_aih, landed_at, file_path, val_tot, dias_perm, dt_saida, munic_mov, cnes,
    min(landed_at) OVER (PARTITION BY n_aih) AS first_landed_at
FROM admissions WHERE n_aih IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY n_aih ORDER BY landed_at DESC, file_path DESC,
    val_tot DESC, dias_perm DESC, dt_saida DESC, munic_mov DESC, cnes DESC) = 1
"""

GOLD_INCREMENTAL_REFRESH = f"""
SELECT municipio_codigo, competencia, count(*) AS total_internacoes,
    avg(dias_permanencia) AS permanencia_media_dias, {AMOUNT_SUM} AS valor_total,
    count(DISTINCT cnes) AS estabelecimentos_distintos,
    count(*) FILTER (epoch_us(landed_at) < epoch_us(TIMESTAMP '2025-01-01')) AS previous_total,
    CASE previous_total WHEN 0 THEN 'inserted' WHEN total_internacoes THEN 'kept'
        ELSE 'updated' END AS outcome
FROM ({VALID_ADMISSIONS}) WHERE municipio_codigo IS NOT NULL AND competencia IS NOT NULL
GROUP BY municipio_codigo, competencia
"""

BY_FALLING_COUNTS = (
    "leitos_existentes DESC, leitos_sus DESC, uti_total_exist DESC, uti_total_sus DESC"
)


def _deduplicate_reports_sql(reports_sql: str, order: str) -> str:
    return f"""
    SELECT cnes, comp, [leitos_existentes, leitos_sus, uti_total_exist, uti_total_sus] AS counts
    FROM ({reports_sql}) WHERE cnes IS NOT NULL AND comp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnes, comp ORDER BY {order}) = 1
    """


_RELEASED = (
    f"SELECT * REPLACE ({parse_int_sql('cnes')} AS cnes) FROM ({BED_FILE_REPORTS})"
)

BED_REVISION_MERGE = f"""
SELECT cnes, comp, now[1] AS leitos_existentes, now[2] AS leitos_sus, now[3] AS uti_total_exist,
    now[4] AS uti_total_sus, before[1] AS previous_leitos,
    CASE WHEN before IS NULL THEN 'inserted' WHEN released IS NULL THEN 'kept'
        WHEN before IS NOT DISTINCT FROM released THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (
    SELECT cnes, comp, o.counts AS before, n.counts AS released, coalesce(n.counts, o.counts) AS now
    FROM ({_deduplicate_reports_sql(BED_REPORTS, BY_FALLING_COUNTS)}) o
    FULL JOIN ({_deduplicate_reports_sql(_RELEASED, "fetched_at DESC, file_id DESC, " + BY_FALLING_COUNTS)}) n
    USING (cnes, comp)
)
"""

FACILITY_REGISTRY_UPSERT = f"""
SELECT cnes, nome_fantasia, municipio_codigo, bairro, possui_hospitalar, possui_centro_cirurgico,
    latitude, longitude, min(fetched_at) OVER facility AS first_seen,
    max(fetched_at) OVER facility AS last_seen
FROM ({REGISTRY_RECORDS}) WHERE cnes IS NOT NULL WINDOW facility AS (PARTITION BY cnes)
QUALIFY row_number() OVER (
    facility ORDER BY fetched_at DESC, feed_id DESC, page_no DESC, record_no DESC) = 1
"""

FACILITY_HISTORY = f"""
WITH sightings AS (
    SELECT *, (nome_fantasia, municipio_codigo, bairro, possui_centro_cirurgico) AS state,
        state IS DISTINCT FROM lag(state) OVER seen AS starts, row_number() OVER seen AS turn
    FROM ({REGISTRY_RECORDS}) WHERE cnes IS NOT NULL
    WINDOW seen AS (PARTITION BY cnes ORDER BY fetched_at, feed_id, page_no, record_no)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY cnes ORDER BY turn))::INT AS version_no
    FROM sightings
)
SELECT cnes, version_no, nome_fantasia, municipio_codigo, bairro, possui_centro_cirurgico,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY cnes ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered GROUP BY 1, 2, 3, 4, 5, 6
"""

ADMISSION_FACILITY_ENRICHMENT = f"""
WITH versions AS MATERIALIZED ({FACILITY_HISTORY}), dated AS (
    SELECT n_aih, cnes, data_internacao,
        (SELECT max(version_no) FROM versions v WHERE v.cnes = a.cnes
            AND epoch_us(valid_from) <= epoch_us(data_internacao)) AS in_force,
        CASE WHEN NOT EXISTS (FROM versions v WHERE v.cnes = a.cnes) THEN 'unregistered'
            WHEN data_internacao IS NULL THEN 'undated' END AS fault
    FROM ({VALID_ADMISSIONS}) a
)
SELECT n_aih, d.cnes, data_internacao,
    coalesce(fault, if(in_force IS NULL, 'earliest', 'in_force')) AS match_kind,
    version_no, nome_fantasia, municipio_codigo, bairro, possui_centro_cirurgico
FROM dated d LEFT JOIN versions v
    ON v.cnes = d.cnes AND version_no = if(fault IS NULL, coalesce(in_force, 1), NULL)
"""
