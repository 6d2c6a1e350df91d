"""Explicit schemas for the landing data. Column names follow the public health datasets."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable fields appended."""
    return StructType([*schema, *struct(**fields)])


SOURCE_COLUMNS = (
    "uf_zi",
    "ano_cmpt",
    "mes_cmpt",
    "munic_res",
    "munic_mov",
    "dt_inter",
    "dt_saida",
    "dias_perm",
    "val_tot",
    "idade",
    "sexo",
    "diag_princ",
    "cnes",
)
BED_COUNT_COLUMNS = (
    "leitos_existentes",
    "leitos_sus",
    "uti_total_exist",
    "uti_total_sus",
)

ADMISSION_RECORD = struct(n_aih=LONG, **dict.fromkeys(SOURCE_COLUMNS, TEXT))
ADMISSIONS = extend(ADMISSION_RECORD, file_path=TEXT, landed_at=TIMESTAMP)

BEDS = struct(
    comp=INT,
    uf=TEXT,
    municipio=TEXT,
    cnes=TEXT,
    nome_estabelecimento=TEXT,
    **dict.fromkeys(BED_COUNT_COLUMNS, INT),
)
BED_FILES = struct(
    file_id=LONG, file_name=TEXT, fetched_at=TIMESTAMP, csv_bytes=BinaryType()
)

FACILITY_PAGES = struct(
    feed_id=TEXT, page_no=INT, codigo_uf=INT, fetched_at=TIMESTAMP, body=TEXT
)
FACILITY_RECORD = struct(
    codigo_cnes=LONG,
    codigo_uf=LONG,
    codigo_municipio=LONG,
    nome_fantasia=TEXT,
    bairro_estabelecimento=TEXT,
    estabelecimento_possui_atendimento_hospitalar=LONG,
    estabelecimento_possui_centro_cirurgico=LONG,
    latitude_estabelecimento_decimo_grau=DOUBLE,
    longitude_estabelecimento_decimo_grau=DOUBLE,
    endereco=struct(
        logradouro=TEXT, numero=TEXT, acesso=struct(rampa=BOOLEAN, andar=LONG)
    ),
    servicos=ArrayType(TEXT),
)

MUNICIPALITIES = struct(municipio_codigo=TEXT, nome=TEXT, uf=TEXT, populacao=LONG)
STATES = struct(uf=TEXT, codigo_uf=TEXT)
MUNICIPALITY_LOCATIONS = struct(
    municipio_codigo=TEXT, latitude=DOUBLE, longitude=DOUBLE
)
QUESTIONS = struct(question_id=LONG, question=TEXT)
