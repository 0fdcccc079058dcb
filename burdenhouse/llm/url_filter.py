"""Classify URLs by explicit rules, falling back to the words in the host and path.

Strings such as `bestcasinobonus` are segmented into their most likely words under a unigram
model. A multinomial naive Bayes classifier then scores the host and path words.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse.llm.batches import to_binary_array, make_text_udf
from burdenhouse.operators.skew import Lookup
from burdenhouse.operators.staging import materialize, release_scratch_tables

ALLOW, BLOCK = "allow", "block"

# Words that indicate gambling, adult, pill, advertising and spam hosts.
UNWANTED_WORDS = (
    *("casino", "poker", "bets", "betting", "slots", "jackpot", "lottery"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra", "payday", "warez"),
    *("ads", "adserver", "spam"),
)
# Benign words that are common in hostnames but may be rare in the training text.
HOST_WORDS = (
    *(
        "www",
        "com",
        "net",
        "org",
        "example",
        "blog",
        "news",
        "shop",
        "mail",
        "wiki",
        "forum",
    ),
    *("online", "free", "best", "cheap", "top", "win", "track", "farm", "bonus"),
    *("roads", "loads", "leads", "reads", "heads", "threads", "alphabets", "spills"),
)

_MAX_WORD_LENGTH = 24
_LISTED_WORD_PROBABILITY = 1e-4
# A name's substrings can total 300 times its size, so process names in small slices.
_SLICE_BYTES = 64 << 10
_URL_PATTERN = "://([^/?#]*)([^?#]*)"


class Segmenter:
    """Segments runs of letters into their most likely words using the Viterbi algorithm.

    `listed_words` get a minimum probability regardless of their counts. An unknown word has the
    probability of a word seen once, divided by 10 per letter. If `counts` covers only part of
    the vocabulary, pass the word count of the full corpus as `total`.
    """

    def __init__(
        self,
        counts: Mapping[str, int],
        listed_words: Iterable[str] = (),
        total: int = 0,
    ):
        total = max(total or sum(counts.values()), 1 / _LISTED_WORD_PROBABILITY)
        self._unknown = math.log(total)
        self._costs = {word: math.log(total / count) for word, count in counts.items()}
        for word in listed_words:
            self._costs[word] = min(
                self._costs.get(word, math.inf), -math.log(_LISTED_WORD_PROBABILITY)
            )

    def cost(self, word: str) -> float:
        return self._costs.get(word, self._unknown + len(word) * math.log(10))

    def split(self, letters: str) -> list[str]:
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            starts = range(max(end - _MAX_WORD_LENGTH, 0), end)
            best.append(
                min(
                    (best[start][0] + self.cost(letters[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(letters)
        while end:
            words.append(letters[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def words_of(self, names: pa.LargeBinaryArray) -> pa.ListArray:
        cached_split = lru_cache(maxsize=None)(self.split)
        words = [
            [word for run in _runs(name) for word in cached_split(run)]
            for name in names.to_pylist()
        ]
        return pa.array(words, pa.list_(pa.string()))

    def with_words(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `<column>_words` with the segmented words of each given column."""
        segment_udf = make_text_udf(self.words_of, "array<string>")
        return df.withColumns(
            {f"{column}_words": segment_udf(column) for column in columns}
        )


@dataclass(frozen=True)
class TableSegmenter:
    """Segments like `Segmenter`, using a (`word`, `count`) lookup table of any size."""

    counts: Lookup
    total: int
    listed: Sequence[str]

    def with_words(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `<column>_words` for each given column, segmenting each distinct value once."""
        distinct_names = df.select(
            F.explode(F.array(*columns)).alias("name")
        ).distinct()
        names = materialize(
            distinct_names.withColumn("id", F.monotonically_increasing_id())
        )
        segmented = materialize(self._split(names))
        release_scratch_tables(names)
        for column in columns:
            words_lookup = Lookup.of(segmented.toDF(column, f"{column}_words"), column)
            df = words_lookup.join_to(df, "left").select(*df.columns, f"{column}_words")
        return df

    def _split(self, names: DataFrame) -> DataFrame:
        """Segment each name after joining in its substring counts, the only counts it needs."""
        listed_words, total = self.listed, self.total

        def segment_batch(texts: pa.Array, word_counts: pa.Array) -> pa.Array:
            words, counts = (
                field.to_pylist() for field in word_counts.flatten().flatten()
            )
            return Segmenter(dict(zip(words, counts)), listed_words, total).words_of(
                to_binary_array(texts)
            )

        substrings = make_text_udf(
            _get_candidate_substrings, "array<string>", _SLICE_BYTES
        )("name")
        substring_counts = (
            self.counts.join_to(
                names.select("id", F.explode_outer(substrings).alias("word"))
            )
            .groupBy("id")
            .agg(F.collect_list(F.struct("word", "count")).alias("known"))
        )
        words = F.arrow_udf(segment_batch, "array<string>")("name", "known").alias(
            "words"
        )
        return names.join(substring_counts, "id", "left").select("name", words)


@dataclass(frozen=True)
class UrlModel:
    """The prior log odds of blocking and the log-likelihood ratio (`evidence`) of each `word`."""

    prior: float
    evidence: Lookup


def train_segmenter(texts: DataFrame) -> TableSegmenter:
    """Build a segmenter from the word counts of the `text` column, with no frequency cutoff."""
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    counts = materialize(
        texts.select(words.alias("word"))
        .filter(F.length("word").between(2, _MAX_WORD_LENGTH))
        .groupBy("word")
        .count()
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    return TableSegmenter(
        Lookup.of(counts, "word"), total, (*UNWANTED_WORDS, *HOST_WORDS)
    )


def parse_urls(pages: DataFrame, segmenter: Segmenter | TableSegmenter) -> DataFrame:
    """Parse URLs into a table of `page_id`, `host`, `path`, `host_words` and `path_words`.

    The host follows the first `://` and is ASCII-lowercased; the path ends at `?` or `#`. Both are
    empty if `url` is null or has no `://`. Duplicate rows are kept, each with a unique `row` ID,
    and other columns are ignored.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _URL_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    url_parts = pages.select(
        "page_id",
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    parsed = segmenter.with_words(url_parts, "host", "path")
    return materialize(parsed.withColumn("row", F.monotonically_increasing_id()))


def has_unwanted_host() -> Column:
    """Flag hosts with an unwanted word, a weak label that also lets the model learn co-occurring words."""
    return F.arrays_overlap("host_words", F.lit(list(UNWANTED_WORDS)))


def train_url_model(
    urls: DataFrame, is_blocked: Column, smoothing: float = 1.0
) -> UrlModel:
    """Fit a naive Bayes model to the parsed URLs where `is_blocked` is not null.

    Smoothing is proportional to class size. Adding the same pseudocount to both classes would
    bias every rare word towards the minority class.
    """
    examples = urls.select(
        is_blocked.alias("blocked"), _words().alias("words")
    ).dropna()
    totals = (
        examples.groupBy("blocked").agg(F.count("*"), F.sum(F.size("words"))).collect()
    )
    row_counts = {True: 1, False: 1}
    word_counts = {True: 1, False: 1}
    for label, row_count, word_count in totals:
        row_counts[label] += row_count
        word_counts[label] += word_count

    def log_likelihood(label: bool) -> Column:
        occurrences = F.count_if(F.col("blocked") == label)
        return F.log(
            occurrences / word_counts[label] + smoothing / sum(word_counts.values())
        )

    evidence = (
        examples.select("blocked", F.explode("words").alias("word"))
        .groupBy("word")
        .agg((log_likelihood(True) - log_likelihood(False)).alias("evidence"))
    )
    return UrlModel(
        math.log(row_counts[True] / row_counts[False]),
        Lookup.of(materialize(evidence), "word"),
    )


def classify_urls(urls: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """Add the matching `rule` (or null), the `verdict` and the model's `block_chance` to parsed URLs.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains by path
    prefix. Precedence is longest rule, then longest host, then block over allow; rules with a null
    are ignored. If no rule matches, a URL is blocked when it has words and `block_chance` > 0.5.
    """
    evidence = (
        model.evidence.join_to(urls.select("row", F.explode(_words()).alias("word")))
        .groupBy("row")
        .agg(F.sum("evidence").alias("evidence"))
    )
    log_odds = model.prior + F.zeroifnull("evidence")
    model_verdict = F.when((log_odds > 0) & (F.size(_words()) > 0), BLOCK).otherwise(
        ALLOW
    )
    joined = urls.join(evidence, "row", "left").join(
        _match_best_rules(urls, rules), "row", "left"
    )
    return joined.select(
        *("page_id", "host", "path", "best.rule"),
        F.coalesce("best.verdict", model_verdict).alias("verdict"),
        (0.5 + 0.5 * F.tanh(log_odds / 2)).alias("block_chance"),
        *("host_words", "path_words"),
    )


def _runs(name: bytes) -> list[str]:
    return re.findall(r"[^\W\d_]+", name.decode(errors="replace").lower())


def _get_candidate_substrings(names: pa.LargeBinaryArray) -> pa.ListArray:
    """Return each name's distinct substrings that the Viterbi search could match to a known word."""

    @lru_cache(maxsize=None)
    def get_substrings(run: str) -> set[str]:
        lengths = range(2, _MAX_WORD_LENGTH + 1)
        return {
            run[start : start + length]
            for length in lengths
            for start in range(len(run) - length + 1)
        }

    candidates = [
        list(set().union(*map(get_substrings, _runs(name))))
        for name in names.to_pylist()
    ]
    return pa.array(candidates, pa.list_(pa.string()))


def _words() -> Column:
    return F.concat("host_words", "path_words")


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each URL's best matching rule, joining on host suffix to scale to any number of rules."""
    rules = rules.select(
        F.col("host").alias("ending"), F.col("path").alias("beginning"), "verdict"
    ).dropna()
    max_depth = rules.agg(F.max(F.size(F.split("ending", r"\.")))).first()[0] or 1
    host_suffixes = F.array(
        *(F.substring_index("host", ".", -1 - depth) for depth in range(max_depth))
    )
    probes = urls.select(
        "row", "path", F.explode(F.array_distinct(host_suffixes)).alias("ending")
    )
    rule = F.concat("ending", "beginning").alias("rule")
    precedence = F.struct(
        F.length(rule).alias("length"), F.length("ending"), "verdict", rule
    )
    return (
        Lookup.of(rules, "ending")
        .join_to(probes)
        .filter(F.col("path").startswith(F.col("beginning")))
        .groupBy("row")
        .agg(F.max(precedence).alias("best"))
    )
