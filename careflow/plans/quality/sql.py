"""DuckDB reference queries for the data quality audits."""

from careflow.plans.inputs_sql import (
    BED_FILE_LINES,
    BED_REPORTS,
    FOLLOWED_PAGES,
    IS_VALID_PERIOD,
    ACCEPTED_RECORDS,
    LANDING_DATE,
    REGISTRY_RECORDS,
    SOURCE_COLUMNS,
    TYPED_ADMISSIONS,
    VALID_ADMISSIONS,
    bed_field_sql,
    parse_digits_sql,
    parse_int_sql,
    record_field_sql,
)
from careflow.schemas import BED_COUNT_COLUMNS, BEDS

PERIOD_COVERAGE = """
WITH expected AS (
    SELECT *, printf('RD%s24%02d.parquet', uf, month) AS expected_file
    FROM (SELECT *, unnest(range(1, 13)) AS month FROM states)
)
SELECT uf, (202400 + month)::INT AS competencia, count(a.file_path) AS row_count,
    count(DISTINCT a.file_path) AS file_count, row_count = 0 AS is_missing, expected_file,
    expected_file IN (SELECT string_split(file_path, '/')[-1] FROM admissions) AS file_landed
FROM expected LEFT JOIN admissions a
    ON left(uf_zi, 2) = codigo_uf AND ano_cmpt = '2024' AND mes_cmpt = printf('%02d', month)
GROUP BY uf, month, expected_file
"""

ADMISSION_QUARANTINE = f"""
SELECT n_aih, file_path, cnes_text AS cnes, dias_perm, val_tot,
    CASE WHEN dias_permanencia IS NULL THEN 'stay_unreadable'
        WHEN dias_permanencia < 0 THEN 'stay_negative'
        WHEN valor_total IS NULL THEN 'amount_unreadable' ELSE 'amount_negative' END AS reason
FROM ({TYPED_ADMISSIONS}) WHERE NOT is_valid
"""

ADMISSION_DATE_GATE = f"""
SELECT file_path, count(*) AS valid_rows,
    count(*) FILTER (dt_inter IS NOT NULL AND data_internacao IS NULL
        OR dt_saida IS NOT NULL AND data_saida IS NULL) AS malformed_rows,
    count(*) FILTER (dt_inter IS NULL OR dt_saida IS NULL) AS missing_rows,
    count(*) FILTER (data_saida < data_internacao) AS reversed_rows,
    count(*) FILTER (data_saida >= data_internacao
        AND data_saida - data_internacao <> dias_permanencia) AS mismatch_rows,
    malformed_rows = 0 AS passes
FROM ({VALID_ADMISSIONS}) GROUP BY file_path
"""

ADMISSION_COLUMN_PROFILE = f"""
WITH cells AS (FROM admissions UNPIVOT INCLUDE NULLS (value FOR column_name IN ({SOURCE_COLUMNS}))),
commonest AS (
    SELECT column_name, value AS top_value, count(*) AS n FROM cells WHERE value IS NOT NULL
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1
)
SELECT column_name, count(*) - count(value) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows, count(DISTINCT value) AS distinct_values,
    max(length(value))::INT AS max_length, top_value, coalesce(n, 0) AS top_rows
FROM cells LEFT JOIN commonest USING (column_name) GROUP BY ALL
"""

LAYER_RECONCILIATION = f"""
SELECT codigo_uf, ano_cmpt, mes_cmpt, count(*) AS raw_rows,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (is_valid AND municipio_codigo IS NULL) AS no_municipality_rows,
    count(municipio_codigo) FILTER (is_valid) AS municipal_rows,
    sum(if(is_valid, valor_total, 0)::DECIMAL(38, 6))::DOUBLE AS valor_total,
    count(n_aih) - count(DISTINCT n_aih) AS surplus_rows
FROM ({TYPED_ADMISSIONS}) GROUP BY ALL
"""

REPORTING_DELAY = f"""
SELECT codigo_uf, competencia, count(*) AS row_count,
    list_sort(list(delay))[(row_count + 1) // 2] AS median_delay,
    list_sort(list(delay))[(9 * row_count + 9) // 10] AS p90_delay,
    count(*) FILTER (delay > 90) AS late_rows, max(landed_at) AS last_landed_at
FROM (SELECT *, ({LANDING_DATE} - data_saida)::INT AS delay FROM ({VALID_ADMISSIONS}))
WHERE codigo_uf IS NOT NULL AND competencia IS NOT NULL AND delay >= 0
GROUP BY codigo_uf, competencia
"""

_IS_UNREADABLE = " OR ".join(
    f"{field} IS NOT NULL AND {parse_digits_sql(field)} IS NULL"
    for field in (bed_field_sql(name.upper()) for name in ("comp", *BED_COUNT_COLUMNS))
)

BED_FILE_AUDIT = f"""
SELECT file_id, file_name, coalesce(separator, ',') AS separator,
    coalesce(array_to_string(list_sort(list_filter(
        {[name.upper() for name in BEDS.names]}, lambda name: list_position(header, name) IS NULL
    )), ','), '') AS missing_columns,
    count(*) FILTER (line_no > 1 AND len(fields) = len(header)) AS accepted_lines,
    count(*) FILTER (len(fields) <> len(header)) AS rejected_lines,
    count(*) FILTER (line_no > 1 AND len(fields) = len(header) AND ({_IS_UNREADABLE}))
        AS unreadable_lines
FROM bed_files LEFT JOIN ({BED_FILE_LINES}) USING (file_id, file_name)
GROUP BY file_id, file_name, separator, header
"""

BED_REPORT_CHECKS = f"""
FROM (
    SELECT comp, uf, cnes, unnest([
        CASE WHEN ({IS_VALID_PERIOD}) IS NOT TRUE THEN 'bad_period' END,
        CASE WHEN codigo_uf IS NULL THEN 'unknown_state' END,
        CASE WHEN {parse_int_sql("cnes")} IS NULL THEN 'bad_facility' END,
        CASE WHEN list_count([{", ".join(BED_COUNT_COLUMNS)}]) < 4 THEN 'missing_count' END,
        CASE WHEN list_min([{", ".join(BED_COUNT_COLUMNS)}]) < 0 THEN 'negative_count' END,
        CASE WHEN leitos_sus > leitos_existentes OR uti_total_sus > uti_total_exist
            THEN 'public_above_total' END,
        CASE WHEN uti_total_exist > leitos_existentes THEN 'icu_above_total' END
    ]) AS broken_rule
    FROM beds LEFT JOIN states USING (uf)
) WHERE broken_rule IS NOT NULL
"""


def _normalise_name_sql(name: str) -> str:
    return f"upper(strip_accents(trim({name}, ' ')))"


BED_MUNICIPALITY_MATCHING = f"""
SELECT b.uf, municipio, bed_rows, count(m.municipio_codigo) AS candidates,
    CASE WHEN candidates = 1 THEN min(m.municipio_codigo) END AS municipio_codigo
FROM (SELECT uf, municipio, count(*) AS bed_rows FROM beds GROUP BY ALL) b
LEFT JOIN municipalities m ON {_normalise_name_sql("b.uf")} = {_normalise_name_sql("m.uf")}
    AND {_normalise_name_sql("municipio")} = {_normalise_name_sql("nome")}
GROUP BY b.uf, municipio, bed_rows
"""

_FLAT_RECORD = f"""feed_id, page_no, record_no, cnes AS codigo_cnes,
    {record_field_sql("codigo_uf", "BIGINT")} AS codigo_uf, nome_fantasia,
    {record_field_sql("endereco.logradouro", "VARCHAR")} AS endereco_logradouro,
    {record_field_sql("endereco.numero", "VARCHAR")} AS endereco_numero,
    {record_field_sql("endereco.acesso.rampa", "BOOLEAN")} AS endereco_acesso_rampa,
    {record_field_sql("endereco.acesso.andar", "BIGINT")} AS endereco_acesso_andar,
    CASE WHEN json_type(record, '$.servicos') = 'ARRAY'
        AND list_has_all(['VARCHAR', 'NULL'], json_type(record, '$.servicos[*]'))
        THEN json_extract_string(record, '$.servicos[*]') END AS servicos"""

FACILITY_RECORDS_FLATTENED = f"SELECT {_FLAT_RECORD} FROM ({REGISTRY_RECORDS})"

FACILITY_ARCHIVE_RESTORE = f"""
SELECT {_FLAT_RECORD} FROM (FROM ({ACCEPTED_RECORDS}) WHERE codigo_uf = 35)
"""

FACILITY_FEED_AUDIT = f"""
SELECT feed_id, count(*) AS pages_landed, count(*) FILTER (is_read) AS pages_read,
    sum(if(is_read, scanned, 0))::BIGINT AS records_scanned,
    sum(if(is_read, hits, 0))::BIGINT AS records_kept, max(stop) FILTER (is_reached) AS stop_reason
FROM ({FOLLOWED_PAGES}) GROUP BY feed_id
"""

FACILITY_FIELD_CENSUS = f"""
WITH RECURSIVE records AS MATERIALIZED ({REGISTRY_RECORDS}), members AS (
    SELECT feed_id, page_no, record_no, NULL::VARCHAR AS field_path, record AS value FROM records
    UNION ALL
    SELECT feed_id, page_no, record_no, concat_ws('.', field_path, unnest(json_keys(value))),
        unnest(json_extract(value, '$.*'))
    FROM members WHERE json_type(value) = 'OBJECT'
)
SELECT field_path, CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
    count(DISTINCT (feed_id, page_no, record_no)) AS record_count,
    count(DISTINCT feed_id) AS feed_count, record_count / (SELECT count(*) FROM records) AS share
FROM members WHERE json_type(value) <> 'OBJECT' GROUP BY 1, 2
"""

FACILITY_SOURCE_COVERAGE = f"""
SELECT cnes, count(*) FILTER (source = 'admissions') AS admission_rows,
    count(*) FILTER (source = 'beds') AS bed_rows,
    count(*) FILTER (source = 'registry') AS registry_records,
    string_agg(DISTINCT source, '+' ORDER BY source) AS sources
FROM (
    SELECT cnes, 'admissions' AS source FROM ({TYPED_ADMISSIONS})
    UNION ALL SELECT cnes, 'beds' FROM ({BED_REPORTS})
    UNION ALL SELECT cnes, 'registry' FROM ({REGISTRY_RECORDS})
) WHERE cnes IS NOT NULL GROUP BY cnes
"""

CROSSWALK_CONFLICTS = f"""
SELECT cnes, municipio_codigo, count(*) AS total_internacoes,
    count(*) / sum(count(*)) OVER facility AS share,
    min(data_saida) AS first_discharge, max(data_saida) AS last_discharge,
    row_number() OVER (facility ORDER BY count(*) DESC, municipio_codigo) = 1 AS is_main
FROM ({VALID_ADMISSIONS}) WHERE cnes IS NOT NULL AND municipio_codigo IS NOT NULL
GROUP BY cnes, municipio_codigo
WINDOW facility AS (PARTITION BY cnes) QUALIFY count(*) OVER facility > 1
"""
