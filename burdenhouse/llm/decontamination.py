"""Finding documents that hold a benchmark's items, word for word or reworded.

A latent semantic search proposes passages. Each is then held against its item by the longest
common subsequence of their words, which insertions, omissions and swapped words only shorten.
A verbatim excerpt may be too small a part of its item for that search, so every run of words in
the corpus is also looked up exactly among those of the items.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from burdenhouse.llm.batches import (
    NON_ALPHANUMERIC,
    to_binary_array,
    split_words,
    make_text_udf,
)
from burdenhouse.llm.corpus import document_key, make_temp_column_name, text_or_empty
from burdenhouse.llm.latent_index import (
    SEGMENT_LENGTH,
    LatentIndex,
    Passages,
    distinct_terms,
    fit_index,
)
from burdenhouse.operators.staging import materialize

# An item without an answer of its own is answered by so many of its last words.
_TRAILING_WORDS = 4

# So many items of a benchmark are fetched by one job.
_PAGE_ITEMS = 1_000

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, near_word: bigint, cosine: double, overlap: double, "
    "has_answer: boolean>>"
)


@dataclass(frozen=True)
class LeakThresholds:
    """What makes a candidate, by `cosine` and TF-IDF `share`, and what makes a leak.

    A leak has `copied` of an item's words in order, or `reworded` of them and the answer, or
    `quoted` of one segment of a longer item, or `run_words` in a row from anywhere in an item.
    Fewer than `least_words` in common is chance.
    """

    cosine: float = 0.2
    share: float = 0.35
    copied: float = 0.7
    reworded: float = 0.5
    quoted: float = 0.9
    least_words: int = 6
    run_words: int = 13


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakThresholds = LeakThresholds(),
    rank: int = 256,
    sample: int = 50_000,
    block_chars: int = 150_000,
) -> DataFrame:
    """One row for each document and item that it holds, with the document's `key` and `doc_id`.

    `near_word` says about where, `overlap` is the share of the item's words found in order,
    and `cosine` and `has_answer` give the other evidence. `benchmark` has `item_id`, `text` and
    optionally `answer`. Case and ASCII punctuation are ignored. Null and empty texts match
    nothing, on either side. Repeated rows count once, and other columns are ignored.

    Items are searched in blocks of about `block_chars`, each against every passage of the corpus,
    which is never shuffled. See `fit_index` for `rank` and `sample`.
    """
    text = F.lower(text_or_empty())
    texts = documents.select(text.alias("text"))
    keyed = documents.select(document_key().alias("key"), text.alias("text"))
    found = [keyed.select("key", F.inline(F.lit(None).cast(_LEAKS_SCHEMA))).limit(0)]
    for items in _iter_benchmark_blocks(benchmark, block_chars):
        block = _BenchmarkBlock(items, rules)
        if len(block.queries):
            block.index = fit_index(
                texts, block.vocabulary, block.queries, rank, sample
            )
            leaks = make_text_udf(block.leaks, _LEAKS_SCHEMA)("text").alias("leaks")
            # The outer form keeps Catalyst from adding a filter that would search a second time.
            hits = keyed.select("key", F.inline_outer(leaks)).where(
                F.col("overlap").isNotNull()
            )
            found.append(materialize(hits))
    return reduce(DataFrame.unionByName, found).distinct().select("key.doc_id", "*")


def drop_contaminated_documents(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows of the documents that `find_leaks` did not list, with all their columns."""
    key = make_temp_column_name(documents, "key")
    return documents.join(
        leaks.select(leaks.key.alias(key)), document_key() == F.col(key), "anti"
    )


def lcs_length(wanted: Sequence[int], found: Sequence[int]) -> int:
    """The length of the longest common subsequence, with a row of its table in one integer."""
    places = defaultdict(int)
    for place, term in enumerate(wanted):
        places[term] |= 1 << place
    row = everywhere = (1 << len(wanted)) - 1
    for term in found:
        if matched := row & places.get(term, 0):
            row = (row + matched | row - matched) & everywhere
    return len(wanted) - row.bit_count()


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    # Lower-casing a literal would make the planner build the Unicode case tables, a heavy job.
    answer = (
        F.lower(text_or_empty("answer")) if "answer" in benchmark.columns else F.lit("")
    )
    items = benchmark.select(
        "item_id", F.lower(text_or_empty()).alias("text"), answer.alias("answer")
    )
    block, size = [], 0
    for item in _iter_sorted_items(items):
        block.append(item)
        size += 1 + len(item.text) + len(item.answer)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _iter_sorted_items(items: DataFrame) -> Iterator[Row]:
    """All distinct items in ascending order, at one job for each page and not for each partition.

    Every job takes megabytes of the caller's heap for buffers, however few rows it brings.
    """
    left = distinct = items.select(F.struct(*items.columns).alias("item")).distinct()
    while True:
        page = [row.item for row in left.orderBy("item").take(_PAGE_ITEMS)]
        yield from page
        if len(page) < _PAGE_ITEMS:
            return
        last = F.struct(*map(F.lit, page[-1])).cast(items.schema.toNullable())
        left = distinct.where(F.col("item") > last)


def _hash_ngrams(terms: np.ndarray, length: int) -> np.ndarray:
    """A hash of the run of this length that starts at each term, as far as one fits."""
    terms = terms.astype(np.uint64)
    hashes = np.zeros(max(len(terms) - length + 1, 0), np.uint64)
    for at in range(length):
        hashes *= _HASH_BASE
        hashes += terms[at : at + len(hashes)]
    return hashes


class _BenchmarkBlock:
    """Some items as lists of terms, their pieces as the queries of an index, and their runs."""

    index: LatentIndex

    def __init__(self, items: list[Row], rules: LeakThresholds):
        parts = [part for item in items for part in (item.text, item.answer)]
        words = split_words(to_binary_array(parts), NON_ALPHANUMERIC)
        self.vocabulary = words.values.unique()
        numbers = words.numbered(self.vocabulary) + 1
        terms = [own.tolist() for own in np.split(numbers, words.bounds[1:-1])]
        self._rules = rules
        self._ids = [item.item_id for item in items]
        self._kind = to_arrow_type(DataType.fromDDL(_LEAKS_SCHEMA))
        self._texts, answers = terms[::2], terms[1::2]
        self._answers = [
            own or text[-_TRAILING_WORDS:] for text, own in zip(self._texts, answers)
        ]
        self._pieces = [
            (item, piece.tolist())
            for item, text in enumerate(self._texts)
            if len(text) >= max(rules.least_words, 1)
            for piece in np.array_split(text, -(-len(text) // SEGMENT_LENGTH))
        ]
        padded = [
            piece + [0] * (SEGMENT_LENGTH - len(piece)) for _, piece in self._pieces
        ]
        self.queries = distinct_terms(
            np.array(padded, np.int32).reshape(-1, SEGMENT_LENGTH)
        )
        query_at = defaultdict(list)
        for query, (item, piece) in enumerate(self._pieces):
            query_at[item] += [query] * len(piece)
        # Each run leads to the queries in which its middle word lies.
        self._runs = defaultdict(set)
        length = rules.run_words
        for item, queries in query_at.items():
            for at in range(len(queries) - length + 1):
                run = tuple(self._texts[item][at : at + length])
                self._runs[run].add(queries[at + length // 2])
        self._hashes = pa.array(_hash_ngrams(numbers, length))

    def leaks(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        passages = Passages.of(texts, self.vocabulary)
        rules = self._rules
        candidates = defaultdict(list)
        for text, start, query, cosine in self.index.search(
            passages, rules.cosine, rules.share
        ):
            item, piece = self._pieces[query]
            candidates[text, item].append((int(start), piece, cosine))
        verbatim = set()
        for text, start, query in self._excerpts(passages):
            item, piece = self._pieces[query]
            cosine = self.index.cosine(passages, text, start, query)
            candidates[text, item].append((start, piece, cosine))
            verbatim.add((text, item))
        found = [[] for _ in range(len(texts))]
        for (text, item), hits in candidates.items():
            terms = passages.terms[slice(*passages.word_bounds[text : text + 2])]
            if leak := self._confirm(terms, item, hits, (text, item) in verbatim):
                found[text].append(leak)
        return pa.array(found, self._kind)

    def _excerpts(self, passages: Passages) -> set[tuple[int, int, int]]:
        """The text, first word and query of each passage in which a run of an item starts."""
        terms = passages.terms
        bounds = passages.word_bounds
        length = self._rules.run_words
        is_listed = pc.is_in(
            pa.array(_hash_ngrams(terms, length)), value_set=self._hashes
        )
        places = np.flatnonzero(is_listed.to_numpy(zero_copy_only=False))
        texts = np.searchsorted(bounds, places, "right") - 1
        return {
            (text, int(at - bounds[text]) // SEGMENT_LENGTH * SEGMENT_LENGTH, query)
            for at, text in zip(places.tolist(), texts.tolist())
            if at + length <= bounds[text + 1]
            for query in self._runs.get(tuple(terms[at : at + length].tolist()), ())
        }

    def _confirm(
        self, terms: np.ndarray, item: int, hits: list[tuple], has_run: bool
    ) -> tuple | None:
        """Hold the item against windows of twice its length around the candidate passages."""
        rules = self._rules
        wanted = self._texts[item]
        answer = self._answers[item]
        span = 2 * len(wanted)
        stride = -(-len(wanted) // 2)
        starts = {
            start
            for at, _, _ in hits
            for start in range(
                max(at - span, 0) // stride * stride, at + 2 * SEGMENT_LENGTH, stride
            )
        }
        common, start = max(
            (lcs_length(wanted, terms[at : at + span].tolist()), at) for at in starts
        )
        nearby = terms[start : start + span + SEGMENT_LENGTH + len(answer)].tolist()
        has_answer = any(
            nearby[at : at + len(answer)] == answer for at in range(len(nearby))
        )
        overlap = common / len(wanted)
        is_quoted = len(wanted) > SEGMENT_LENGTH and any(
            lcs_length(piece, terms[at : at + 2 * SEGMENT_LENGTH].tolist())
            >= rules.quoted * len(piece)
            for at, piece, _ in hits
        )
        needed = rules.reworded if has_answer else rules.copied
        if common < rules.least_words or not (
            overlap >= needed or is_quoted or has_run
        ):
            return None
        return (
            self._ids[item],
            start,
            max(cosine for _, _, cosine in hits),
            overlap,
            has_answer,
        )
