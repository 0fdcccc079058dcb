"""Document-level quality rules and host-level filtering based on rule failure rates.

Each host's failure rate is shrunk towards the global rate using an empirical Bayes beta prior, so
a few bad pages reject a host only when rates vary widely across hosts. No Python UDFs are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse.llm.corpus import WORD, text_or_empty
from burdenhouse.operators.skew import Lookup
from burdenhouse.operators.staging import evaluate_once, materialize

TOO_SHORT, REPETITIVE = "too_short", "repetitive"

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1_000.0)
_TRIGRAM_FIELDS = ("first", "second", "third")


@dataclass(frozen=True)
class QualityThresholds:
    """Acceptance thresholds for document metrics and the smoothed host failure rate."""

    least_words: int = 50
    most_repeated_words: float = 0.5
    most_repeated_lines: float = 0.5
    most_symbols_per_word: float = 0.25
    word_length: tuple[float, float] = (2.0, 20.0)
    most_host_failures: float = 0.5


def compute_text_metrics(documents: DataFrame, host: Column | str) -> DataFrame:
    """Return `doc_id`, `host` and the text metrics used by the quality rules.

    `word_chars` counts code points in words. `n_lines` counts lines containing a word, and
    `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts the words
    covered by any trigram that occurs more than once in the text.
    """
    text = F.col("text")
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    return (
        documents.select(
            "doc_id", F.coalesce(host).alias("host"), text_or_empty().alias("text")
        )
        .select("*", evaluate_once(words=words, lines=lines))
        .select("*", evaluate_once(windows=_sorted_trigrams(F.col("words"))))
        .select(
            "doc_id",
            "host",
            *(col.cast("bigint").alias(name) for name, col in metrics.items()),
        )
    )


def evaluate_quality_by_host(
    documents: DataFrame,
    host: Column | str,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's text metrics, `failed_rules`, `host_failure_rate`, `host_kept` and `kept`.

    A document is kept if it passes every rule and its host is kept. Thresholds are inclusive.
    Null and empty texts have no words and fail as too short. Documents with a null host are
    excluded from host failure rates and checked against the document rules only. Duplicate rows
    are counted separately, and other columns are ignored. Texts are read once, and only counts
    are shuffled.
    """
    metrics = materialize(compute_text_metrics(documents, host))
    evaluated = metrics.withColumn("failed_rules", _failed_rules(thresholds))
    has_failures = F.size("failed_rules") > 0
    host_stats = materialize(
        evaluated.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("pages"), F.count_if(has_failures).alias("failures"))
    )
    prior_mean, prior_strength = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("pages") + prior_strength
    )
    host_rates = Lookup.of(
        host_stats.select("host", smoothed_rate.alias("host_failure_rate")), "host"
    )
    host_kept = F.coalesce(
        F.col("host_failure_rate") <= thresholds.most_host_failures, F.lit(True)
    )
    return host_rates.join_to(evaluated, "left").select(
        *evaluated.columns,
        "host_failure_rate",
        host_kept.alias("host_kept"),
        (host_kept & ~has_failures).alias("kept"),
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-host `failures` out of `pages` and return its mean and strength.

    Uses the method of moments: the strength is estimated from the overdispersion of host failure
    rates relative to binomial variance.
    """
    pages = F.col("pages").cast("double")
    failures = F.col("failures").cast("double")
    sums = map(F.sum, (pages, failures, failures * failures / pages, pages * pages))
    n_hosts, n_pages, n_failures, weighted_sq_rates, sum_sq_pages = host_stats.agg(
        F.count("*"), *sums
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    mean = n_failures / n_pages if n_hosts else 0.0
    if n_hosts < 2 or n_pages == n_hosts or mean in (0, 1):
        return mean, min_strength
    overdispersion = (weighted_sq_rates - n_failures * mean) / (mean * (1 - mean)) - (
        n_hosts - 1
    )
    correlation = overdispersion / (n_pages - sum_sq_pages / n_pages - (n_hosts - 1))
    return mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their start positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.size(words) - 2
    shifted_words = [
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate(_TRIGRAM_FIELDS, 1)
    ]
    starts = F.sequence(F.lit(1), n_trigrams).alias("start")
    return F.when(n_trigrams > 0, F.sort_array(F.arrays_zip(*shifted_words, starts)))


def _count_repeated_words(trigrams: Column) -> Column:
    def matches_previous(i: Column) -> Column:
        first, second, third = (
            trigrams[i][field] == trigrams[i - 1][field] for field in _TRIGRAM_FIELDS
        )
        return third & second & first

    def get_word_positions(i: Column) -> Column:
        starts = (trigrams[i]["start"], trigrams[i - 1]["start"])
        return F.array(*(start + offset for start in starts for offset in range(3)))

    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.size(trigrams) - 1), matches_previous
    )
    positions = F.array_distinct(
        F.flatten(F.transform(duplicate_indices, get_word_positions))
    )
    return F.when(F.array_size(trigrams) > 1, F.size(positions)).otherwise(0)


def _failed_rules(thresholds: QualityThresholds) -> Column:
    n_words, (min_length, max_length) = F.col("n_words"), thresholds.word_length
    violations = {
        TOO_SHORT: n_words < thresholds.least_words,
        REPETITIVE: F.col("n_repeat_words") > thresholds.most_repeated_words * n_words,
        "repeated_lines": F.col("n_dup_lines")
        > thresholds.most_repeated_lines * F.col("n_lines"),
        "symbols": F.col("n_symbols") > thresholds.most_symbols_per_word * n_words,
        "word_length": ~F.col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
