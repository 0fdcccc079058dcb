"""Queries that apply the operators to the tables in a corpus directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.llm.corpus import document_key, read_corpus
from burdenhouse.llm.decontamination import find_leaks
from burdenhouse.llm.host_rules import REPETITIVE, TOO_SHORT, evaluate_quality_by_host
from burdenhouse.llm.language_model import score_texts, train_language_model
from burdenhouse.llm.license_notices import LICENSE_NOTICES, LicenseTemplate
from burdenhouse.llm.licenses import find_licenses
from burdenhouse.llm.line_dedup import dedup_lines
from burdenhouse.llm.mixing import plan_mix
from burdenhouse.llm.near_duplicates import cluster_near_duplicates
from burdenhouse.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from burdenhouse.llm.token_counts import count_tokens, load_piece_scores
from burdenhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    has_unwanted_host,
    classify_urls,
    train_segmenter,
    parse_urls,
    train_url_model,
)
from burdenhouse.operators.ordering import with_row_number

QUALITY_THRESHOLD = 0.3

# Phrases whose exact matches are counted in the license report.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = [5, 2, 1]

URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(read_corpus(spark, data_dir, "documents"), load_piece_scores())


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and the positions of exact base phrase matches.

    `score` is the highest containment of a template in a matching block, or 0 without a match.
    """
    templates = list(dict.fromkeys([*BASE_PHRASES, *LICENSE_NOTICES]))
    base_matches = F.filter(
        "matches", lambda m: (m.template < len(BASE_PHRASES)) & (F.size(m.places) > 0)
    )
    positions = F.flatten(base_matches["places"])

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return find_licenses(read_corpus(spark, data_dir, "documents"), templates).select(
        "doc_id",
        "n_words",
        F.size(positions).cast("bigint").alias("n_base"),
        F.array_min(positions).alias("first_word"),
        F.array_max(positions).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def plan_weighted_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix 1.5 times the size of the corpus, with at most two copies of each document."""
    sources = with_row_number(
        documents.select("source").distinct(), [], [F.asc_nulls_last("source")], "turn"
    )
    weight = F.lit(SOURCE_WEIGHTS)[(F.col("turn") - 1) % len(SOURCE_WEIGHTS)].alias(
        "weight"
    )
    return plan_mix(
        documents, sources.select("source", weight), volume=1.5, most_copies=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's target."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_weighted_mix(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    documents = read_corpus(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=7)
    model = train_language_model(documents.filter(~is_held_out))
    return score_texts(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def build_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on the labelled documents, holding out one of five folds."""
    train_labels = labels.filter(~_is_in_fold(0, of=5)).select(
        "doc_id", F.col("quality").alias("label")
    )
    return train_quality_model(documents, train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled high quality."""
    documents = read_corpus(spark, data_dir, "documents")
    model = build_quality_model(documents, read_corpus(spark, data_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id",
        _is_in_fold(0, of=5).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the leaked item count and the best match."""
    documents = read_corpus(spark, data_dir, "documents")
    best_match = F.max(F.struct("overlap", "cosine", "item_id")).alias("closest")
    leaks = (
        find_leaks(documents, read_corpus(spark, data_dir, "benchmark"))
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    return (
        documents.select(document_key().alias("key"))
        .join(leaks, "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "closest.item_id",
            *(
                F.zeroifnull(f"closest.{name}").alias(name)
                for name in ("overlap", "cosine")
            ),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a classifier on the URL's words."""
    pages = read_corpus(spark, data_dir, "pages")
    visible_text = pages.select(
        F.regexp_replace("html", "<[^<>]*+>", " ").alias("text")
    )
    urls = parse_urls(pages, train_segmenter(visible_text))
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return classify_urls(urls, rules, train_url_model(urls, has_unwanted_host()))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents")).drop(
        "key"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule counts and verdict.

    Documents have no URL, so `source` is used as the host.
    """
    base_failed = F.arrays_overlap("failed_rules", F.lit([TOO_SHORT, REPETITIVE]))
    return evaluate_quality_by_host(
        read_corpus(spark, data_dir, "documents"), "source"
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
