"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and the benchmark. All but the last preserve their input columns, regardless of their
names, and recompute ``n_chars`` where the text changed. Null and empty texts pass through every
stage and are packed as a single end token; empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm import tables, toxicity
from careflow.llm.decontamination import find_contamination
from careflow.llm.jaccard import JaccardJoin
from careflow.llm.line_dedup import drop_boilerplate
from careflow.llm.packing import pack_documents
from careflow.llm.queries import load_training_labels
from careflow.session import new_temp_path

MAX_CONTAMINATED_SHARE = 0.5


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator's row filters and text edits while preserving the input schema."""
    transformed_df = operator(docs.select("text", F.struct("*").alias("row")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return transformed_df.select(row.alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold."""
    lexicon = toxicity.learn_lexicon(docs, load_training_labels(spark, sf_dir, "toxic"))
    is_clean = F.col("toxicity") < toxicity.TOXICITY_THRESHOLD
    return _apply_operator(
        docs, lambda df: toxicity.score_toxicity(df, lexicon).filter(is_clean)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines without dropping any documents."""
    return _apply_operator(
        docs, lambda df: drop_boilerplate(df, host="row.source", count_copies=False)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""

    def decontaminate(df: DataFrame) -> DataFrame:
        annotated_df = find_contamination(df, tables.read(spark, sf_dir, "benchmark"))
        filtered_df = annotated_df.filter(
            F.col("n_hit") <= MAX_CONTAMINATED_SHARE * F.col("n_words")
        )
        return filtered_df.withColumn("text", F.col("clean_text"))

    return _apply_operator(docs, decontaminate)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign their chunks, including token ids, to sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, base: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed chunks.

    Each stage's output is written as Parquet under ``base`` (by default a new directory on shared
    storage) and read back as input to the next stage.
    """
    base = base or new_temp_path(spark, "corpus")
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
