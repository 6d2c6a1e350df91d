"""Jobs that run each operator with production settings on the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm import packing, quality, tables, toxicity, url_filter
from careflow.llm.decontamination import find_contamination
from careflow.llm.jaccard import JaccardJoin
from careflow.llm.language_model import score_texts, train_language_model
from careflow.llm.line_dedup import drop_boilerplate
from careflow.llm.neighbours import find_nearest_neighbours

# Crawl policy: site and path rules take precedence over spam keywords in the hostname.
SITE_VERDICTS = {
    "net/": url_filter.BLOCK,
    "example.net/en/": url_filter.ALLOW,
    "example.com/de/": url_filter.BLOCK,
    "org/fr/": url_filter.ALLOW,
}
SPAM_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")

QUERY_SAMPLE_INTERVAL = 20


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``label_col`` as ``label``, excluding the held-out third of the rows."""
    labels = tables.read(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _is_held_out() -> Column:
    return tables.in_fold(1, 3)


def _classify_by_threshold(
    scored_df: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return JaccardJoin().link(tables.read(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a context-mixing language model trained on six of seven folds."""
    docs = tables.read(spark, data_dir, "documents")
    is_held_out = tables.in_fold(2, 7)
    model = train_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = tables.read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL.

    ``rule`` is the matching site rule, if any; ``decided_by`` is the site or spam keyword rule that
    determined the verdict.
    """
    rules = url_filter.build_site_rules(
        SITE_VERDICTS
    ) + url_filter.build_host_word_rules(SPAM_HOST_WORDS)
    verdicts_df = url_filter.filter_urls(tables.read(spark, data_dir, "pages"), rules)
    rule = F.col("rule")
    site_rule = F.when(rule.isin(*SITE_VERDICTS), rule).alias("rule")
    return verdicts_df.select(
        "page_id", "host", "path", site_rule, "verdict", rule.alias("decided_by")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    docs = tables.read(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_chunks_to_sequences(chunks, packing.estimate_num_groups(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a byte-level CNN trained on the quality labels."""
    docs = tables.read(spark, data_dir, "documents")
    model = quality.train_quality_model(
        docs, load_training_labels(spark, data_dir, "quality")
    )
    return _classify_by_threshold(
        quality.score_quality(docs, model), "quality", quality.QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents using the attack grammar and an insult lexicon learned from the labels."""
    docs = tables.read(spark, data_dir, "documents")
    lexicon = toxicity.learn_lexicon(
        docs, load_training_labels(spark, data_dir, "toxic")
    )
    return _classify_by_threshold(
        toxicity.score_toxicity(docs, lexicon), "toxicity", toxicity.TOXICITY_THRESHOLD
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that are repeated across many pages of the same source."""
    docs = tables.read(spark, data_dir, "documents")
    cleaned_df = drop_boilerplate(docs, host="source", count_copies=False)
    return cleaned_df.select("doc_id", "source", "n_lines", "n_dropped", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a hash of the matched item ids."""
    docs, benchmark = (
        tables.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
