"""Remove exact and near-duplicate lines across a corpus. No Python UDFs are used.

Each MinHash signature component applies its own hash function to all of a line's shingles and takes
the minimum, so LSH bands stay independent even for lines with few shingles. Signatures are computed
in a single pass of generated code that processes shingles in blocks.
"""

import operator
import random
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse.llm.corpus import apply_decisions, document_key, make_temp_column_name
from burdenhouse.llm.linking import cluster_similar_sets
from burdenhouse.operators.skew import Lookup
from burdenhouse.operators.staging import (
    evaluate_once,
    materialize,
    release_scratch_tables,
)
from burdenhouse.session import session_settings

_INLINE_WHITESPACE = " \t\v\f\r"
# Shingles per aggregate update; small enough for the JVM to compile the generated code.
_BLOCK_SIZE = 32
# Expressions built under this setting wrap on overflow, regardless of when they are executed.
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}
# The scratch tables hold hashes and distinct lines, which do not benefit from dictionary encoding.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


def dedup_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 10,
    bands: int = 8,
    band_size: int = 4,
    counts: tuple[str, str] = ("n_lines", "n_removed"),
) -> DataFrame:
    """Remove exact and near-duplicate lines and report the number removed from each document.

    Two lines match if the exact Jaccard similarity of their character shingles is at least
    `threshold`, ignoring case and surrounding whitespace. A line shorter than a shingle counts as
    one shingle. In each connected component of matches, the first line by `doc_id` (nulls last)
    and position is kept. The default bands give 98.5% recall at similarity 0.8 and 99.98% at 0.9.
    Exact duplicates are always found.

    `text` is rewritten, the columns named by `counts` hold the original and removed line counts,
    and other columns pass through. Blank lines are preserved as formatting and are not counted.
    Null and empty texts are unchanged. Rows with the same `doc_id` and `text` are treated as one
    document and returned once.
    """
    lines = (
        documents.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(F.split("text", "\n")).alias("number", "content"))
        .filter(_is_non_blank(F.col("content")))
        .withColumn("id", F.xxhash64("content"))
    )

    def fetch_lines(ids: DataFrame) -> DataFrame:
        matched_lines = Lookup.of(ids, "id").join_to(
            lines.select("id", "content"), "left_semi"
        )
        return (
            matched_lines.select("content")
            .distinct()
            .withColumn("id", F.xxhash64("content"))
        )

    def extract_shingles(content: Column) -> Column:
        def hash_shingles(units: Column) -> Column:
            starts = _shingle_offsets(units, shingle_chars)
            return F.transform(
                starts, lambda start: _hash_shingle(units, start, shingle_chars)
            )

        # Wrap in a single-element array so the line is encoded once rather than once per shingle.
        return F.transform(F.array(_code_units(content)), hash_shingles)[0]

    with session_settings(documents.sparkSession, _NO_DICTIONARY_ENCODING):
        signatures = materialize(
            _compute_minhash_signatures(lines, shingle_chars, bands, band_size)
        )
        clusters = cluster_similar_sets(
            signatures, fetch_lines, extract_shingles, threshold
        )
        release_scratch_tables(signatures)
        first_occurrences = materialize(_find_first_occurrences(lines, clusters))
    return apply_decisions(
        documents, first_occurrences, partial(_remove_duplicate_lines, counts=counts)
    )


def _is_non_blank(line: Column) -> Column:
    """Check whether a line is non-blank. A first-byte comparison skips the regex for most lines."""
    return (line >= "!") | line.rlike(f"[^{_INLINE_WHITESPACE}]")


def _code_units(line: Column) -> Column:
    """Trim, lowercase and encode a line as UTF-16 so that shingles start at fixed byte offsets."""
    needs_trim = reduce(
        operator.or_, map(line.endswith, _INLINE_WHITESPACE), line < "!"
    )
    trimmed = F.when(needs_trim, F.btrim(line, F.lit(_INLINE_WHITESPACE))).otherwise(
        line
    )
    return F.encode(F.lower(trimmed), "UTF-16LE")


def _last_shingle_offset(units: Column, shingle_chars: int) -> Column:
    return F.greatest(F.length(units) - (2 * shingle_chars - 1), F.lit(1))


def _shingle_offsets(units: Column, shingle_chars: int, stride: int = 1) -> Column:
    return F.sequence(
        F.lit(1), _last_shingle_offset(units, shingle_chars), F.lit(2 * stride)
    )


def _hash_shingle(units: Column, start: Column, shingle_chars: int) -> Column:
    return F.xxhash64(F.substring(units, start, F.lit(2 * shingle_chars)))


def _tournament_min_sql(terms: list[str], func: str = "least") -> str:
    """Build SQL for the minimum of integer terms, or its bitwise complement if `func` is `greatest`.

    Terms are reduced pairwise, complementing the result at each level. This lets the JVM emit
    branchless code, whereas one long `least` compiles to branches that mispredict on random hashes.
    """
    if func == "least" and len(terms) == 2:
        return f"least({terms[0]}, {terms[1]})"
    if len(terms) == 1:
        return f"({terms[0]})" if func == "least" else f"(~({terms[0]}))"
    opposite_func = "greatest" if func == "least" else "least"
    return f"{func}(~{_tournament_min_sql(terms[::2], opposite_func)}, ~{_tournament_min_sql(terms[1::2], opposite_func)})"


def _compute_minhash_signatures(
    lines: DataFrame, shingle_chars: int, bands: int, band_size: int
) -> DataFrame:
    """Compute LSH `buckets` per distinct line. Exact duplicates are combined before the shuffle."""
    n_hashes = bands * band_size
    units = F.col("units")
    # An odd multiplier permutes the 32-bit integers. Subtracting 2**31 from the values offsets their
    # products by the same amount, so signed comparison preserves the order of the unsigned products.
    multipliers = random.Random(0).sample(range(1, 2**32, 2), n_hashes)

    def hash_shingle_at(i: int) -> Column:
        # Pad the last block by repeating the last shingle, which does not affect the minimum.
        start = F.least(F.col("start") + 2 * i, "last")
        unsigned_hash = F.shiftrightunsigned(
            _hash_shingle(units, start, shingle_chars), 33
        )
        return (unsigned_hash - 2**31).cast("int").alias(f"value{i}")

    def build_minhash_agg(n: int) -> Column:
        multiplier = (multipliers[n] + 2**31) % 2**32 - 2**31
        products = [f"value{i} * {multiplier}" for i in range(_BLOCK_SIZE)]
        # Apply the same complement trick to the final aggregation: min(x) == ~max(~x).
        return F.expr(f"~max(~{_tournament_min_sql(products)}) + {2**31} AS lowest{n}")

    with session_settings(lines.sparkSession, _ANSI_DISABLED_CONF):
        signatures = (
            lines.select("id", _code_units(F.col("content")).alias("units"))
            .withColumn("last", _last_shingle_offset(units, shingle_chars))
            .select(
                "*",
                F.explode(_shingle_offsets(units, shingle_chars, _BLOCK_SIZE)).alias(
                    "start"
                ),
            )
            .select("id", "start", *map(hash_shingle_at, range(_BLOCK_SIZE)))
            .groupBy("id")
            .agg(
                F.expr("count_if(start = 1) AS copies"),
                *map(build_minhash_agg, range(n_hashes)),
            )
        )
    buckets = [
        F.xxhash64(F.lit(band), *(f"lowest{n}" for n in range(band, n_hashes, bands)))
        for band in range(bands)
    ]
    return signatures.select("id", "copies", F.array(*buckets).alias("buckets"))


def _find_first_occurrences(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return, per document, the numbers of the lines that occur first in their cluster."""
    sort_key = F.struct(
        F.col("key.doc_id").isNull().alias("unnamed"), "key.*", "number"
    )
    return (
        Lookup.of(clusters, "id")
        .join_to(lines.select("id", sort_key.alias("place")), "left")
        .groupBy(F.coalesce("root", "id"))
        .agg(F.min("place").alias("place"))
        # Group by individual columns, which sort much faster than a struct.
        .groupBy("place.digest", "place.doc_id")
        .agg(F.collect_list("place.number").alias("decision"))
        .select(F.struct("doc_id", "digest").alias("key"), "decision")
    )


def _remove_duplicate_lines(
    documents: DataFrame, first: Column, counts: tuple[str, str]
) -> DataFrame:
    lines_col = make_temp_column_name(documents, "lines")
    blanks_col = make_temp_column_name(documents, "blanks")
    first = F.coalesce(first, F.array())
    blank_indices = F.array_compact(
        F.transform(lines_col, lambda line, i: F.when(~_is_non_blank(line), i))
    )
    retained_lines = F.transform(
        F.sort_array(F.concat(first, blanks_col)), lambda i: F.col(lines_col)[i]
    )
    n_lines = F.zeroifnull(F.array_size(lines_col) - F.array_size(blanks_col)).cast(
        "bigint"
    )
    output_columns = {
        "text": F.array_join(retained_lines, "\n"),
        counts[0]: n_lines,
        counts[1]: n_lines - F.size(first),
    }
    return (
        documents.select("*", evaluate_once(**{lines_col: F.split("text", "\n")}))
        .select("*", evaluate_once(**{blanks_col: blank_indices}))
        .withColumns(output_columns)
        .drop(lines_col, blanks_col)
    )
