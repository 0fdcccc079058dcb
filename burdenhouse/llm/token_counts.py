"""Count the tokens a unigram tokenizer would produce for each text, without materializing them.

Texts are split before each run of spaces, a boundary no piece can cross. Distinct pre-tokens are
inserted into a trie whose nodes cache the best segmentation of each prefix. A shared prefix is
therefore scored only once, and a pre-token's token count is read from its last node.
"""

import math
import os
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenhouse.llm.batches import (
    TokenizedBatch,
    pack,
    slices,
    sum_segments,
    unpack_texts,
)

# SentencePiece's space marker, and its penalty for unknown pieces relative to the lowest score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SLICE_BYTES = 8 << 20
_CODE_POINT_BITS = 21


def load_piece_scores(
    path: str | None = None, from_ranks: bool = True
) -> dict[str, float]:
    """Load the log probability of each non-special piece in a SentencePiece model.

    The default model is read from `TOKENIZER_DIR`. BPE models only rank their pieces, so
    `from_ranks` assigns Zipf probabilities; disable it to use a unigram model's own scores.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    if not from_ranks:
        return {model.id_to_piece(i): model.get_score(i) for i in piece_ids}
    total = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
    return {
        model.id_to_piece(i): -math.log(rank * total)
        for rank, i in enumerate(piece_ids, 1)
    }


def count_tokens(
    documents: DataFrame, piece_scores: Mapping[str, float], most_nodes: int = 800_000
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_pretokens` and `log_prob` for each text's best segmentation.

    As in SentencePiece, a leading space is added, and an out-of-vocabulary character falls back
    to one token per UTF-8 byte. Null and empty texts have 0 tokens. Rows are counted independently
    and other columns are ignored. Ties go to the segmentation with the longer last piece.

    No shuffle is needed. Each task builds its own trie and resets it once it exceeds `most_nodes`,
    which bounds memory use without affecting the results.
    """
    pieces = {
        piece.replace(_SPACE_MARKER, " "): score
        for piece, score in piece_scores.items()
    }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixScoreTrie(pieces, most_nodes)
        for batch in batches:
            parts = [
                _count_batch_tokens(texts, trie)
                for texts in slices(batch["text"], _SLICE_BYTES)
            ]
            columns = [batch["doc_id"], *map(np.concatenate, zip(*parts))]
            yield pa.record_batch(
                columns, ["doc_id", "n_tokens", "n_pretokens", "log_prob"]
            )

    text = F.concat(
        F.lit(" "),
        F.replace(F.nullif("text", F.lit("")), F.lit(_SPACE_MARKER), F.lit(" ")),
    )
    return documents.select(
        F.col("doc_id").cast("bigint"), text.alias("text")
    ).mapInArrow(
        count_partition,
        "doc_id bigint, n_tokens bigint, n_pretokens bigint, log_prob double",
    )


class PrefixScoreTrie:
    """A trie of pre-tokens. Each node stores the Viterbi score and token count of its prefix."""

    def __init__(self, pieces: Mapping[str, float], most_nodes: int):
        self._most_nodes = most_nodes
        self._unknown = min(pieces.values(), default=0.0) - _UNKNOWN_PENALTY
        # Index every suffix of every piece so the backward search can stop early.
        self._endings = {
            piece[start:]: -math.inf for piece in pieces for start in range(len(piece))
        }
        self._endings.update(pieces)
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def insert(self, pretoken: str) -> tuple[int, float]:
        """Insert a pre-token and return its token count and score. Only new prefixes are scored."""
        if len(self._children) > self._most_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for code_point in map(ord, pretoken):
            edge = node << _CODE_POINT_BITS | code_point
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._new_node(pretoken, path)
            path.append(node)
        return self._counts[node], self._scores[node]

    def _new_node(self, pretoken: str, path: list[int]) -> int:
        scores = self._scores
        suffix_scores = self._endings
        end = len(path)
        last_char = pretoken[end - 1]
        best_score = -math.inf
        prev_node = path[-1]
        num_tokens = 1
        if suffix_scores.get(last_char, -math.inf) == -math.inf:
            best_score = scores[prev_node] + self._unknown
            num_tokens = len(last_char.encode())
        for start in range(end - 1, -1, -1):
            score = suffix_scores.get(pretoken[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if score >= best_score:
                best_score = score
                prev_node = path[start]
                num_tokens = 1
        scores.append(best_score)
        self._counts.append(self._counts[prev_node] + num_tokens)
        return len(scores) - 1


def _pretokenize(texts: pa.LargeBinaryArray) -> TokenizedBatch:
    data, offsets = unpack_texts(texts)
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedBatch(pack(data, boundaries), np.searchsorted(boundaries, offsets))


def _count_batch_tokens(
    texts: pa.LargeBinaryArray, trie: PrefixScoreTrie
) -> tuple[np.ndarray, ...]:
    pretokens = _pretokenize(texts)
    encoded = pretokens.values.dictionary_encode()
    results = [
        trie.insert(pretoken.decode(errors="replace"))
        for pretoken in encoded.dictionary.to_pylist()
    ]
    counts, scores = np.array(results).reshape(-1, 2).T
    indices = encoded.indices.to_numpy()
    return (
        sum_segments(counts.astype(np.int64)[indices], pretokens.bounds),
        pretokens.counts,
        sum_segments(scores[indices], pretokens.bounds),
    )
