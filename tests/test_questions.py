"""Test natural-language question answering. The questions in this module are synthetic."""

from careflow.plans.analysis.questions import answer_questions, gold_question_answering
from careflow.plans.medallion import sql
from careflow.sources import landing
from tests.compare import assert_rows_equal, run_sql

INDICATOR_ROWS = [
    (350010, 90, 10.0, 9.0),
    (350020, 90, 50.0, 1.8),
    (350030, 5, None, None),
]
CAPACITY_ROWS = [(350010, 4.0), (350020, 3.0)]
MONTHLY_ROWS = [("02", 100, 7.5), ("12", 85, 9.5)]
NULL_ANSWER = [(None, None, None)]

EXPECTED_ANSWERS = {
    "Quais os 2 municípios com maior volume de internações?": [
        (1, 350010, 90),
        (2, 350020, 90),
    ],
    "qual cidade tem MAIS internacoes por leito": [(1, 350010, 9)],
    "Which cities have the fewest beds?": [(1, 350010, 10), (2, 350020, 50)],
    "Em 2024, qual mês teve o maior gasto?": [(1, 12, 9.5)],
    f"Top {10**30}  months by admissions in SP..": [(1, 2, 100), (2, 12, 85)],
    "Qual município tem mais leitos de UTI?": [(1, 350010, 4)],
    "Which cities have at least 50 beds?": [(1, 350020, 50)],
    "Which cities have more than 50 beds?": NULL_ANSWER,
    "Quais municípios têm mais de 9 leitos?": [(1, 350020, 50), (2, 350010, 10)],
    "Quais municípios têm pressão assistencial abaixo de 1,9?": [(1, 350020, 1.8)],
    "Which months have at most 7.5 total amount": [(1, 2, 7.5)],
    "Show care pressure for city 350020": [(None, 350020, 1.8)],
    "Mostre internações do mês 12.": [(None, 12, 85)],
    "Quantos leitos tem o município 350030?": NULL_ANSWER,
}
UNSUPPORTED_QUESTIONS = [
    "Which city had the most admissions in month 12?",
    "Which city had the most admissions in 2019?",
    "Which city had the most admissions in RJ?",
    "Which city has the most paediatric beds?",
    "Which 3 cities have the most beds and admissions?",
    "Which 3 cities have more than 5 beds?",
    "Which cities have more than 1,000 admissions?",
    "Which month had the most beds?",
    "Which cities have beds?",
    "Top 0 cities by beds",
    "Will it rain?",
    "",
    None,
]


def test_answers_supported_questions_and_returns_null_otherwise(spark):
    bed_columns_ddl = "leitos_existentes_total double, internacoes_por_leito double"
    tables = [
        spark.createDataFrame(
            INDICATOR_ROWS,
            f"municipio_codigo int, total_internacoes bigint, {bed_columns_ddl}",
        ),
        spark.createDataFrame(
            CAPACITY_ROWS, "municipio_codigo int, uti_existentes_total double"
        ),
        spark.createDataFrame(
            MONTHLY_ROWS,
            "mes_competencia string, total_internacoes bigint, valor_total_periodo double",
        ),
    ]
    expected_by_question = EXPECTED_ANSWERS | dict.fromkeys(
        UNSUPPORTED_QUESTIONS, NULL_ANSWER
    )
    questions_df = spark.createDataFrame(
        [(text,) for text in expected_by_question] * 2, "question string"
    )
    answers_df = answer_questions(questions_df, *tables)
    expected = [
        (question, question in EXPECTED_ANSWERS, rank, answer, value and float(value))
        for question, rows in expected_by_question.items()
        for rank, answer, value in rows
    ]
    actual_df = answers_df.selectExpr(
        "question", "measure IS NOT NULL", "posicao", "answer", "value"
    )
    assert_rows_equal(actual_df, expected * 2)


def test_top_n_questions_support_any_limit(spark):
    volume_df = spark.range(1500).selectExpr(
        "id AS municipio_codigo", "id AS total_internacoes"
    )
    sizes = [1, 7, 8, 999, 1000, 1024, 9999]
    questions = [(size, f"Top {size} municipalities by admissions") for size in sizes]
    answers_df = answer_questions(
        spark.createDataFrame(questions, "size int, question string"), volume_df
    )
    assert_rows_equal(
        answers_df.groupBy("size").count(), [(size, min(size, 1500)) for size in sizes]
    )


def test_answers_to_landed_questions_match_gold_tables(spark, medium_dir):
    expected_values = {}
    municipal_queries = (
        sql.MUNICIPAL_VOLUME,
        sql.MUNICIPAL_CAPACITY,
        sql.CARE_PRESSURE,
    )
    for query in (sql.MONTHLY_SEASONALITY, *municipal_queries):
        for row in run_sql(medium_dir, query).to_pylist():
            key, *_ = row.values()
            expected_values |= {(name, int(key)): value for name, value in row.items()}
    answers_pdf = gold_question_answering(spark, medium_dir).toPandas()
    questions_pdf = answers_pdf.drop_duplicates("question_id")
    assert len(questions_pdf) == landing.read(spark, medium_dir, "questions").count()
    assert (
        0.7 < questions_pdf.measure.notna().mean() < 0.9
        and questions_pdf.measure.nunique() == 11
    )
    for row in answers_pdf.dropna(subset="answer").itertuples():
        assert row.value == expected_values[row.measure, row.answer]
