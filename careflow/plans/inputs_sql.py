"""The typing rules in plain DuckDB SQL, over views named after the landed tables.

Each package of jobs has a module ``sql`` that states their results on top of these. The statements
favour the obvious form over the scalable one, so that they check the jobs independently.
"""


def _if_numeric_sql(text: str, value: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') THEN {value} END"
    )


def parse_int_sql(text: str) -> str:
    """SQL that reads text as a 32-bit integer."""
    return _if_numeric_sql(text, f"TRY_CAST({text} AS INTEGER)")


def parse_double_sql(text: str) -> str:
    """SQL that reads text as a finite double."""
    value = f"TRY_CAST({text} AS DOUBLE)"
    return _if_numeric_sql(text, f"CASE WHEN isfinite({value}) THEN {value} END")


def parse_digits_sql(text: str) -> str:
    """SQL that reads optionally signed digits as a 32-bit integer."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INT) END"


def parse_date_sql(text: str) -> str:
    """SQL that reads ``yyyyMMdd`` as a date."""
    is_shaped = f"regexp_full_match({text}, '[0-9]{{8}}') AND {text} >= '0001'"
    return f"CASE WHEN {is_shaped} THEN try_strptime({text}, '%Y%m%d')::DATE END"


def record_field_sql(path: str, kind: str) -> str:
    """SQL that reads a field of the JSON ``record`` if it has the type that ``kind`` calls for."""
    accepted = {
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "VARCHAR": "'VARCHAR'",
        "BOOLEAN": "'BOOLEAN'",
    }[kind]
    value = f"TRY_CAST(json_extract_string(record, '$.{path}') AS {kind})"
    return f"CASE WHEN json_type(record, '$.{path}') IN ({accepted}) THEN {value} END"


SOURCE_COLUMNS = """uf_zi, ano_cmpt, mes_cmpt, munic_res, munic_mov, dt_inter, dt_saida,
    dias_perm, val_tot, idade, sexo, diag_princ, cnes"""

ADMISSION_IN_SCOPE = "starts_with(uf_zi, '35') AND ano_cmpt = '2024' AND mes_cmpt IN ('02', '06', '08', '12')"
BED_REPORT_IN_SCOPE = "uf = 'SP' AND comp IN (202402, 202406, 202408, 202412)"
IS_VALID_PERIOD = "comp BETWEEN 100000 AND 999999 AND comp % 100 BETWEEN 1 AND 12"

AMOUNT_SUM = "sum(valor_total::DECIMAL(38, 6))::DOUBLE"
LANDING_DATE = "make_timestamp(epoch_us(landed_at))::DATE"

TYPED_ADMISSIONS = f"""
SELECT *,
    coalesce(dias_permanencia >= 0 AND valor_total >= 0, false) AS is_valid,
    CASE WHEN regexp_full_match(mes_cmpt, '0[1-9]|1[0-2]') THEN ano * 100 + mes_cmpt::INT END
        AS competencia
FROM (
    SELECT * EXCLUDE (cnes, idade, sexo),
        a.cnes AS cnes_text,
        {parse_int_sql("a.cnes")} AS cnes,
        {parse_int_sql("munic_res")} AS municipio_residencia,
        {parse_int_sql("munic_mov")} AS municipio_codigo,
        {parse_date_sql("dt_inter")} AS data_internacao,
        {parse_date_sql("dt_saida")} AS data_saida,
        {parse_int_sql("dias_perm")} AS dias_permanencia,
        {parse_double_sql("val_tot")} AS valor_total,
        {parse_int_sql("a.idade")} AS idade,
        CASE a.sexo WHEN '1' THEN 'Masculino' WHEN '3' THEN 'Feminino' ELSE 'Ignorado' END AS sexo,
        nullif(upper(trim(diag_princ, ' ')), '') AS diagnostico,
        left(uf_zi, 2) AS codigo_uf,
        CASE WHEN regexp_full_match(ano_cmpt, '[0-9]{{4}}') THEN ano_cmpt::INT END AS ano
    FROM admissions a
)
"""

VALID_ADMISSIONS = f"SELECT * FROM ({TYPED_ADMISSIONS}) WHERE is_valid"

BED_REPORTS = f"SELECT * REPLACE ({parse_int_sql('cnes')} AS cnes) FROM beds"

MONTHLY_BEDS = f"""
SELECT cnes, comp AS competencia, max(leitos_existentes) AS leitos FROM ({BED_REPORTS}) GROUP BY ALL
"""

# Every non-empty line of every bed file, the header included, with its unquoted fields.
BED_FILE_LINES = r"""
WITH texts AS (
    SELECT * EXCLUDE (csv_bytes), string_split_regex(array_to_string(list_transform(
        regexp_extract_all(hex(csv_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)
    ), ''), '\r?\n') AS lines
    FROM bed_files
), lines AS (
    SELECT * EXCLUDE (lines), if(contains(lines[1], ';'), ';', ',') AS separator,
        unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM texts
), split AS (
    SELECT *, list_transform(
        if(separator = ';',
            regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1),
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM lines WHERE line <> ''
)
SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header FROM split
"""


def bed_field_sql(name: str) -> str:
    """SQL for the text of a column in a row of ``BED_FILE_LINES``."""
    return f"fields[list_position(header, '{name}')]"


BED_FILE_REPORTS = f"""
SELECT file_id, fetched_at,
    {parse_digits_sql(bed_field_sql("COMP"))} AS comp,
    {bed_field_sql("UF")} AS uf,
    {bed_field_sql("MUNICIPIO")} AS municipio,
    {bed_field_sql("CNES")} AS cnes,
    {bed_field_sql("NOME_ESTABELECIMENTO")} AS nome_estabelecimento,
    {parse_digits_sql(bed_field_sql("LEITOS_EXISTENTES"))} AS leitos_existentes,
    {parse_digits_sql(bed_field_sql("LEITOS_SUS"))} AS leitos_sus,
    {parse_digits_sql(bed_field_sql("UTI_TOTAL_EXIST"))} AS uti_total_exist,
    {parse_digits_sql(bed_field_sql("UTI_TOTAL_SUS"))} AS uti_total_sus
FROM ({BED_FILE_LINES}) WHERE line_no > 1 AND len(fields) = len(header)
"""

PARSED_PAGES = """
SELECT * EXCLUDE (body), coalesce(list_filter(
    CASE WHEN json_valid(body) THEN
        if(json_type(body) = 'ARRAY', body -> '$[*]', body -> '$.estabelecimentos[*]')
    END, lambda element: json_type(element) = 'OBJECT'), []) AS records
FROM (SELECT DISTINCT * FROM facility_pages)
"""

REGISTRY_RECORDS = f"""
SELECT *,
    coalesce({record_field_sql("codigo_uf", "DOUBLE")} = codigo_uf, false) AS is_match,
    {record_field_sql("codigo_cnes", "BIGINT")} AS cnes,
    {record_field_sql("nome_fantasia", "VARCHAR")} AS nome_fantasia,
    {record_field_sql("codigo_municipio", "BIGINT")} AS municipio_codigo,
    {record_field_sql("bairro_estabelecimento", "VARCHAR")} AS bairro,
    {record_field_sql("estabelecimento_possui_atendimento_hospitalar", "BIGINT")} AS possui_hospitalar,
    {record_field_sql("estabelecimento_possui_centro_cirurgico", "BIGINT")} AS possui_centro_cirurgico,
    {record_field_sql("latitude_estabelecimento_decimo_grau", "DOUBLE")} AS latitude,
    {record_field_sql("longitude_estabelecimento_decimo_grau", "DOUBLE")} AS longitude
FROM (
    SELECT * EXCLUDE (records), unnest(records) AS record,
        (generate_subscripts(records, 1) - 1)::INT AS record_no
    FROM ({PARSED_PAGES})
)
"""

# Every distinct page with the stop that it would cause, and whether it is reached and read.
FOLLOWED_PAGES = f"""
WITH records AS MATERIALIZED ({REGISTRY_RECORDS}), openings AS (
    SELECT feed_id, page_no,
        list((t.fullkey, t.type, t.atom::VARCHAR) ORDER BY t.fullkey) AS opening
    FROM (FROM records WHERE record_no = 0), json_tree(record) t GROUP BY ALL
), pages AS (
    SELECT feed_id, page_no, count(record) AS scanned, count(*) FILTER (is_match) AS hits
    FROM (SELECT DISTINCT feed_id, page_no FROM facility_pages)
    LEFT JOIN records USING (feed_id, page_no) GROUP BY ALL
), stops AS (
    SELECT *, CASE
        WHEN scanned = 0 THEN 'no_records'
        WHEN opening = lag(opening) OVER feed THEN 'repeated_page'
        WHEN sum(hits) OVER feed >= 300 THEN 'target'
        WHEN row_number() OVER feed = 100 THEN 'page_limit'
        WHEN lead(page_no) OVER feed IS NULL THEN 'end' END AS stop
    FROM pages LEFT JOIN openings USING (feed_id, page_no)
    WINDOW feed AS (PARTITION BY feed_id ORDER BY page_no)
)
SELECT feed_id, page_no, scanned, hits, stop,
    page_no <= min(page_no) FILTER (stop IS NOT NULL) OVER (PARTITION BY feed_id) AS is_reached,
    is_reached AND coalesce(stop, '') NOT IN ('no_records', 'repeated_page') AS is_read
FROM stops
"""

ACCEPTED_RECORDS = f"""
SELECT r.* FROM ({REGISTRY_RECORDS}) r JOIN ({FOLLOWED_PAGES}) USING (feed_id, page_no)
WHERE is_read AND is_match
"""
