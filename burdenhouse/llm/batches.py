"""Working on Arrow batches of texts inside tasks, in bounded memory and without a loop per word."""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# The bytes that end a word: white space, or all of ASCII but letters and digits.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1 << 14

_SUM_BLOCK_SIZE = 4096
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedBatch(NamedTuple):
    """The words of several texts in a row. Text i has those from bounds[i] to bounds[i + 1]."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def numbered(self, vocabulary: pa.LargeBinaryArray) -> np.ndarray:
        """Each word's position in the vocabulary, or -1."""
        return pc.index_in(self.values, value_set=vocabulary).fill_null(-1).to_numpy()


def to_binary_array(texts: pa.Array | list) -> pa.LargeBinaryArray:
    texts = pa.array(texts, pa.large_binary()) if isinstance(texts, list) else texts
    return texts.cast(pa.large_binary()).fill_null(b"")


def unpack_texts(texts: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts, and the offsets at which they start and end."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def pack(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices(
    texts: pa.Array, most_bytes: int = SLICE_BYTES
) -> Iterator[pa.LargeBinaryArray]:
    """Runs of whole texts of bounded size. A larger text makes a run of its own."""
    texts = to_binary_array(texts)
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            np.searchsorted(offsets, offsets[start] + most_bytes, "right") - 1 - start
        )
        count = int(np.clip(fitting, 1, SLICE_ROWS))
        yield texts.slice(start, count)
        start += count


def split_words(
    texts: pa.LargeBinaryArray, separators: bytes, lower: bool = False
) -> TokenizedBatch:
    """The runs of bytes between separators; with `lower`, A to Z are lower-cased."""
    data, offsets = unpack_texts(texts)
    data = data.lower() if lower else data
    inside = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lengths = np.flatnonzero(inside & ~joined[1:]) + 1 - starts
    values = pack(data.translate(None, separators), counts_to_offsets(lengths))
    return TokenizedBatch(values, np.searchsorted(starts, offsets))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes laid end to end: each member's group, and its place in it."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of values; 0 for an empty run."""
    return np.where(
        np.diff(bounds) > 0, np.add.reduceat(np.append(values, 0), bounds[:-1]), 0
    )


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, with the constants of SplitMix64."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def hash_words(words: pa.LargeBinaryArray) -> np.ndarray:
    """A 64-bit hash of each whole word, taken eight bytes at a time."""
    data, offsets = unpack_texts(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def chunk(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        content = eights[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        return mix64(mix64(content) + left.astype(np.uint64))

    hashes = chunk(starts, lengths)
    word, place = expand_group_indices(np.maximum(lengths - 1, 0) // 8)
    skipped = 8 * (place + 1)
    np.add.at(hashes, word, chunk(starts[word] + skipped, lengths[word] - skipped))
    return hashes


def make_text_udf(
    compute: Callable[[pa.LargeBinaryArray], pa.Array],
    returns: str,
    most_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """A column function that applies `compute` to slices of whole texts."""
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def on_texts(texts: pa.Array) -> pa.Array:
        parts = [compute(part).cast(arrow_kind) for part in slices(texts, most_bytes)]
        return pa.chunked_array(parts, arrow_kind).combine_chunks()

    return F.arrow_udf(on_texts, kind)


def sum_partition_vectors(
    rows: DataFrame, compute: Callable[[Iterator[pa.Array]], np.ndarray], size: int
) -> np.ndarray:
    """Add up the vectors that each task computes from the batches of its one column.

    The vectors are added by executors, block by block, so only their sum reaches the caller.
    """

    def as_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (batch.column(0) for batch in batches)
        if (first := next(columns, None)) is not None:
            vector = compute(chain([first], columns)).astype(np.float64)
            blocks = pack(
                vector.tobytes(),
                8 * np.append(np.arange(0, size, _SUM_BLOCK_SIZE), size),
            )
            numbers = np.arange(len(blocks))
            yield pa.record_batch(
                {"block": numbers, "values": blocks.cast(pa.binary())}
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            block, (data, _) = batch["block"][:1], unpack_texts(
                to_binary_array(batch["values"])
            )
            total += np.frombuffer(data).reshape(len(batch), -1).sum(axis=0)
        yield pa.record_batch({"block": block, "values": [total.tobytes()]})

    schema = "block bigint, values binary"
    sums = rows.mapInArrow(as_blocks, schema).groupBy("block").applyInArrow(add, schema)
    data = b"".join(values for _, values in sorted(sums.collect()))
    return np.frombuffer(data) if data else np.zeros(size)
