"""Detect license notices with an exact set-containment join between text blocks and templates.

Tokens are word bigrams, so scattered words do not match a notice. Blocks overlap by half and are
twice as long as the longest template, so every notice fits entirely within a block.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenhouse.llm.batches import (
    NON_ALPHANUMERIC,
    TokenizedBatch,
    to_binary_array,
    to_list_array,
    to_struct_array,
    split_words,
    make_text_udf,
)
from burdenhouse.llm.license_notices import LICENSE_NOTICES, LicenseTemplate
from burdenhouse.operators.staging import evaluate_once, materialize

# The template index is broadcast. These word limits keep it under roughly 100 MB.
_MAX_TOTAL_TEMPLATE_WORDS = 100_000
_MAX_TEMPLATE_LENGTH = 500

_BLOCKS_SCHEMA = "struct<n_words: bigint, blocks: array<struct<start: bigint, codes: array<bigint>>>>"


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NOTICES,
    containment: float = 0.85,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the license template `matches` for each document.

    A block matches if it contains at least the `containment` fraction of a template's tokens.
    Each match has the block's `start` word offset, the `template` index and `label`, the actual
    `containment`, and `places`: the word offsets of verbatim occurrences, each reported in only
    one block. Words are ASCII-lowercased runs of letters, digits and non-ASCII characters, and
    offsets are 0-based. Null and empty texts have no words and no matches. Rows are scanned
    independently, and other columns are ignored.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    tokens = _TemplateTokens([template.text for template in templates])
    blocks_col = make_text_udf(tokens.blocks, _BLOCKS_SCHEMA)(F.col("text"))
    tokenized = materialize(
        documents.select("doc_id", blocks_col.alias("cut")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "cut.*"
        )
    )
    blocks = tokenized.select("row", F.inline("blocks")).withColumn(
        "tokens",
        F.array_distinct(F.transform("codes", lambda code: code % tokens.count)),
    )
    matches = _containment_join(blocks, tokens, templates, containment)
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    return tokenized.join(matches_by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


class _TemplateTokens:
    """Vocabulary of template bigrams. Blocks omit other bigrams, which cannot add to the overlap.

    Each token in a block is encoded as `offset * count + token_id`.
    """

    def __init__(self, texts: list[str]):
        words = split_words(to_binary_array(texts), NON_ALPHANUMERIC, lower=True)
        if (
            not texts
            or words.counts.min() < 2
            or words.counts.max() > _MAX_TEMPLATE_LENGTH
        ):
            raise ValueError(f"give templates of 2 to {_MAX_TEMPLATE_LENGTH} words")
        if len(words.values) > _MAX_TOTAL_TEMPLATE_WORDS:
            raise ValueError(
                f"give templates of at most {_MAX_TOTAL_TEMPLATE_WORDS} words at a time"
            )
        self._vocabulary = words.values.unique()
        self._pairs = np.unique(self._word_pairs(words)[2])
        self.count = len(self._pairs)
        self.stride = int(words.counts.max())
        template_ids, offsets, token_ids = self._tokens(words)
        self.codes = np.split(
            offsets * self.count + token_ids, np.flatnonzero(np.diff(template_ids)) + 1
        )

    def _word_pairs(self, words: TokenizedBatch) -> tuple[np.ndarray, ...]:
        word_ids = words.numbered(self._vocabulary).astype(np.int64)
        starts = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        starts = starts[~np.isin(starts + 1, words.bounds)]
        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        return (
            text_ids,
            starts - words.bounds[text_ids],
            word_ids[starts] * len(self._vocabulary) + word_ids[starts + 1],
        )

    def _tokens(self, words: TokenizedBatch) -> tuple[np.ndarray, ...]:
        text_ids, positions, bigrams = self._word_pairs(words)
        is_known = np.isin(bigrams, self._pairs)
        return (
            text_ids[is_known],
            positions[is_known],
            np.searchsorted(self._pairs, bigrams[is_known]),
        )

    def blocks(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        words = split_words(texts, NON_ALPHANUMERIC, lower=True)
        text_ids, positions, token_ids = (
            np.repeat(values, 2) for values in self._tokens(words)
        )
        starts = (
            positions // self.stride - np.arange(len(positions)) % 2
        ) * self.stride
        order = np.lexsort((starts, text_ids))
        order = order[starts[order] >= 0]
        codes = ((positions - starts) * self.count + token_ids)[order]
        text_ids, starts = text_ids[order], starts[order]
        block_offsets = np.flatnonzero(
            (np.diff(text_ids, prepend=-1) != 0) | (np.diff(starts, prepend=-1) != 0)
        )
        blocks = to_struct_array(
            start=starts[block_offsets],
            codes=to_list_array(codes, np.append(block_offsets, len(codes))),
        )
        text_offsets = np.searchsorted(
            text_ids[block_offsets], np.arange(len(texts) + 1)
        )
        return to_struct_array(
            n_words=words.counts, blocks=to_list_array(blocks, text_offsets)
        )


def _rank_tokens_by_frequency(blocks: DataFrame, n_tokens: int) -> np.ndarray:
    """Rank tokens by the number of corpus blocks that contain them, rarest first."""
    frequencies = np.zeros(n_tokens)
    for token_id, n_blocks in (
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    ):
        frequencies[token_id] = n_blocks
    return np.argsort(np.argsort(frequencies, kind="stable"))


def _build_prefix_index(
    tokens: _TemplateTokens,
    ranks: np.ndarray,
    templates: Sequence[LicenseTemplate],
    containment: float,
) -> pa.Table:
    """Index each template by its rarest tokens. A block with none of them cannot match."""
    entries = []
    for template_id, (template, codes) in enumerate(
        zip(templates, tokens.codes, strict=True)
    ):
        template_ranks = np.unique(ranks[codes % tokens.count]).tolist()
        min_overlap = max(math.ceil(round(containment * len(template_ranks), 9)), 1)
        entry = {
            "template": template_id,
            "label": template.label,
            "wanted": template_ranks,
            "needed": min_overlap,
        }
        entries += [
            {
                **entry,
                "wording": codes,
                "rank": template_ranks[i],
                "wanted_left": len(template_ranks) - i,
            }
            for i in range(len(template_ranks) - min_overlap + 1)
        ]
    return pa.Table.from_pylist(entries)


def _containment_join(
    blocks: DataFrame,
    tokens: _TemplateTokens,
    templates: Sequence[LicenseTemplate],
    containment: float,
) -> DataFrame:
    ranks = _rank_tokens_by_frequency(blocks, tokens.count)
    prefix_index = _build_prefix_index(tokens, ranks, templates, containment)
    rank_lookup = F.from_json(F.lit(str(ranks.tolist())), "array<bigint>")
    block_ranks = F.sort_array(
        F.transform("tokens", lambda token_id: rank_lookup[token_id])
    )
    probes = (
        blocks.filter(F.size("codes") >= min(prefix_index["needed"].to_pylist()))
        .select("row", "start", "codes", evaluate_once(held=block_ranks))
        .select("*", F.posexplode("held").alias("place", "rank"))
    )
    length_filter = F.size("held") >= F.col("needed")
    positional_filter = F.least(
        F.size("held") - F.col("place"), "wanted_left"
    ) >= F.col("needed")
    candidates = probes.join(
        F.broadcast(blocks.sparkSession.createDataFrame(prefix_index)), "rank"
    ).filter(length_filter & positional_filter)
    # A block and template can join on several tokens; deduplicate by keeping the rarest shared one.
    verified = candidates.select(
        "*", evaluate_once(shared=F.array_intersect("held", "wanted"))
    ).filter(
        (F.size("shared") >= F.col("needed")) & (F.array_min("shared") == F.col("rank"))
    )
    exact_match_offsets = F.filter(
        F.sequence(F.lit(0), F.lit(tokens.stride - 1)),
        lambda offset: F.forall(
            "wording",
            lambda code: F.array_contains("codes", code + offset * tokens.count),
        ),
    )
    match = F.struct(
        "start",
        "template",
        "label",
        (F.size("shared") / F.size("wanted")).alias("containment"),
        F.transform(exact_match_offsets, lambda offset: offset + F.col("start")).alias(
            "places"
        ),
    )
    return verified.select("row", match.alias("match"))
