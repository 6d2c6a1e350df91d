"""Answer a table of natural-language questions in Portuguese or English from the gold tables.

Parsing uses regexes rather than a grammar or language model. Each known phrase is replaced by a
one-letter token, and the resulting sequence must match one of a few templates. A question with a
number, period or qualifier that would be ignored is left unanswered rather than misinterpreted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.functions.text import match_key
from careflow.operators.joins import lookup_join
from careflow.operators.layout import evaluate_once
from careflow.plans.medallion.run import GOLD_TABLES, build_gold
from careflow.scope import DEFAULT_SCOPE, Scope
from careflow.sources import landing
from careflow.sources.lake import Lake

# Regexes matched against upper-case text without accents. The first matching entry is used.
MEASURE_PATTERNS = {
    "internacoes_por_leito": "INTERNACOES POR LEITO|ADMISSIONS PER BED|PRESSAO(?: ASSISTENCIAL)?"
    "|(?:CARE )?PRESSURE",
    "estabelecimentos_com_leito": "ESTABELECIMENTOS COM LEITOS?|FACILITIES WITH BEDS",
    "leitos_sus_total": "LEITOS (?:DO )?SUS|LEITOS PUBLICOS|PUBLIC BEDS",
    "uti_existentes_total": "LEITOS DE UTI|ICU BEDS",
    "leitos_existentes_total": "LEITOS|BEDS",
    "estabelecimentos_distintos": "ESTABELECIMENTOS|HOSPITAIS|FACILITIES|HOSPITALS",
    "permanencia_media_dias": "PERMANENCIA MEDIA|(?:MEAN|AVERAGE) STAY",
    "idade_media": "IDADE MEDIA|(?:MEAN|AVERAGE) AGE",
    "valor_medio_aih": "VALOR MEDIO|(?:MEAN|AVERAGE) AMOUNT",
    "valor_total_periodo": "VALOR TOTAL|GASTOS?|TOTAL AMOUNT|SPENDING",
    "total_internacoes": "(?:VOLUME DE )?INTERNACOES|ADMISSION VOLUME|ADMISSIONS",
}
# (Portuguese, English) patterns, kept separate because Portuguese uses a decimal comma.
COMPARISON_PATTERNS = {
    ">": ("MAIS DE|ACIMA DE", "MORE THAN|ABOVE"),
    "<": ("MENOS DE|ABAIXO DE", "FEWER THAN|LESS THAN|BELOW"),
    ">=": ("PELO MENOS|NO MINIMO", "AT LEAST"),
    "<=": ("NO MAXIMO", "AT MOST"),
}
ORDER_PATTERNS = {
    "highest": "MAIS|MAIOR(?:ES)?|MOST|HIGHEST|LARGEST|LONGEST|TOP",
    "lowest": "MENOS|MENOR(?:ES)?|FEWEST|LEAST|LOWEST|SMALLEST|SHORTEST",
}
# (singular, plural) patterns for each subject.
SUBJECT_PATTERNS = {
    "municipio_codigo": (
        "MUNICIPIO|CIDADE|MUNICIPALITY|CITY",
        "MUNICIPIOS|CIDADES|MUNICIPALITIES|CITIES",
    ),
    "mes_competencia": ("MES|MONTH", "MESES|MONTHS"),
}
STOP_WORD_PATTERN = (
    "QUAL|QUAIS|QUANT[OA]S|MOSTRE|[OA]S?|D[OA]|COM|TEM|TEVE|TIVERAM"
    "|WHICH|WHAT|HOW MANY|SHOW|THE|IS|HAS|HAVE|HAD|WITH|BY|FOR|OF"
)
DEFAULT_RANKING_SIZE = 5

# Tokens: m measure, c comparison, o order, s singular subject, p plural subject,
# k subject with code, n number.
_RANKING = "^(n?pom|on?pm|n?som|onsm)$"
_COMPARISON = "^[ps](cm|mc)$"
_LOOKUP = "^mk$"
_REQUEST_KEYS = ["subject", "measure", "order", "band"]


def _build_phrase_regex(*phrases: str) -> str:
    return rf"(?<!\S)(?:{'|'.join(phrases)})(?!\S)"


def _first_matching_term(vocabulary: Mapping[str, str]) -> Column:
    words = F.col("words")
    return F.coalesce(
        *[
            F.when(words.rlike(_build_phrase_regex(pattern)), name)
            for name, pattern in vocabulary.items()
        ]
    )


def _parse_questions(
    questions: DataFrame, scope: Scope, available_measures: list[str]
) -> DataFrame:
    """Parse each question into query fields such as ``subject``, ``measure`` and ``number``.

    ``subject``, ``measure`` and ``order`` are null if the question is not recognised.
    """
    comparisons = {
        op: rf"(?:{portuguese}) [0-9]+(?:,[0-9]+)?|(?:{english}) [0-9]+(?:\.[0-9]+)?"
        for op, (portuguese, english) in COMPARISON_PATTERNS.items()
    }
    singular, plural = ("|".join(forms) for forms in zip(*SUBJECT_PATTERNS.values()))
    token_patterns = {
        "m": MEASURE_PATTERNS.values(),
        "c": comparisons.values(),
        "k": [f"(?:{singular}) -?[0-9]+"],
        "s": [singular],
        "p": [plural],
        "o": ORDER_PATTERNS.values(),
        "n": ["0*[1-9][0-9]*"],
        "": [STOP_WORD_PATTERN],
    }
    normalised = F.regexp_replace(
        match_key(F.col("question")), r"(?:[\s?!]|[.,](?![0-9]))++", " "
    )
    words = F.regexp_replace(
        normalised, _build_phrase_regex(f"(?:EM|IN) (?:{scope.year}|{scope.state})"), ""
    )
    tokens = F.col("words")
    for token, phrases in token_patterns.items():
        tokens = F.regexp_replace(tokens, _build_phrase_regex(*phrases), token)

    packed = questions.select(F.struct("*").alias("asked"), "question")
    parsed = evaluate_once(
        evaluate_once(packed, words=words),
        shape=F.replace(tokens, F.lit(" ")),
        subject=_first_matching_term(
            {name: "|".join(forms) for name, forms in SUBJECT_PATTERNS.items()}
        ),
        measure=_first_matching_term(MEASURE_PATTERNS),
        sign=_first_matching_term(comparisons),
        direction=_first_matching_term(ORDER_PATTERNS),
        number=F.translate(
            F.regexp_substr("words", F.lit("-?[0-9][0-9.,]*")), ",", "."
        ),
    )
    tokens = F.when(
        F.concat_ws(".", "subject", "measure").isin(available_measures), F.col("shape")
    )
    order = (
        F.when(tokens.rlike(_RANKING), F.col("direction"))
        .when(tokens.rlike(_LOOKUP), "code")
        .when(tokens.rlike(_COMPARISON) & F.col("sign").startswith(">"), "highest")
        .when(tokens.rlike(_COMPARISON), "lowest")
    )
    default_size = F.when(tokens.contains("p"), DEFAULT_RANKING_SIZE).otherwise(1)
    number = F.coalesce(F.col("number").try_cast("double"), default_size)
    recognised_cols = {
        name: F.when(order.isNotNull(), F.col(name)) for name in ("subject", "measure")
    }
    return parsed.withColumns({"order": order, "number": number, **recognised_cols})


def _rank_bucket(rank: Column) -> Column:
    """Map ranks to buckets that double in size, so a small top-k query joins few rows."""
    return F.floor(F.log2(F.least(rank, F.lit(2**31)) + 0.5))


def answer_questions(
    questions: DataFrame, *tables: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Add an ``answer`` (a municipality code or a month) and its ``value`` to each ``question``.

    ``tables`` are the gold tables for ``scope``. Rankings and comparisons return one row per
    ``posicao``, breaking ties by lowest code. A question with no matching data gets one row with a
    null answer; if it was not recognised, its ``subject`` and ``measure`` are null as well.
    """
    measure_dfs = {
        f"{subject}.{measure}": table.select(
            F.lit(subject).alias("subject"),
            F.lit(measure).alias("measure"),
            F.col(subject).cast("int").alias("answer"),
            F.col(measure).cast("double").alias("value"),
        )
        for table in tables
        for subject in SUBJECT_PATTERNS.keys() & table.columns
        for measure in MEASURE_PATTERNS.keys() & table.columns
    }
    order, value, number, rank = map(F.col, ("order", "value", "number", "posicao"))
    is_lookup = order == "code"
    # Each window partition has one row per municipality or month, regardless of admission volume.
    rank_window = Window.partitionBy(*_REQUEST_KEYS[:-1])
    rank_window = rank_window.orderBy(
        F.when(order == "highest", -value).otherwise(value), "answer"
    )
    candidates = (
        reduce(DataFrame.union, measure_dfs.values())
        .dropna()
        .withColumn("order", F.explode(F.lit([*ORDER_PATTERNS, "code"])))
        .withColumn("posicao", F.when(~is_lookup, F.row_number().over(rank_window)))
        .withColumn(
            "band", F.when(is_lookup, F.col("answer")).otherwise(_rank_bucket(rank))
        )
    )
    max_bucket = _rank_bucket(F.when(F.isnull("sign"), number))
    buckets = F.when(is_lookup, F.array(number.try_cast("long"))).when(
        order.isNotNull(), F.sequence(F.lit(0), max_bucket)
    )
    requests = _parse_questions(questions, scope, list(measure_dfs))
    requests = requests.select("*", F.posexplode_outer(buckets).alias("turn", "band"))
    comparisons = [
        F.expr(f"sign = '{op}' AND value {op} number") for op in COMPARISON_PATTERNS
    ]
    is_match = F.greatest(is_lookup, F.isnull("sign") & (rank <= number), *comparisons)
    is_first = (F.coalesce("turn", F.lit(0)) == 0) & (F.coalesce(rank, F.lit(1)) == 1)
    answer_cols = [
        F.when(is_match, F.col(name)).alias(name)
        for name in ("posicao", "answer", "value")
    ]
    answered = lookup_join(requests, candidates, _REQUEST_KEYS, "left").filter(
        is_match | is_first
    )
    return answered.select("asked.*", "subject", "measure", *answer_cols)


def answer_questions_from_lake(lake: Lake, questions: DataFrame) -> DataFrame:
    """Answer questions from a lake's four gold tables, within the scope they were built for."""
    tables = [lake.read(table) for table in GOLD_TABLES]
    build_metadata = lake.receipt(GOLD_TABLES[0])
    return answer_questions(questions, *tables, scope=Scope(**build_metadata["scope"]))


def gold_question_answering(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Build the gold layer and answer the landing-zone questions; unrecognised ones get nulls."""
    lake = build_gold(spark, data_dir, base, scope)
    return answer_questions_from_lake(lake, landing.read(spark, data_dir, "questions"))
