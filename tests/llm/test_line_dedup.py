import random
import re
from string import ascii_lowercase

from pyspark.sql import functions as F

from burdenhouse.llm.line_dedup import _compute_minhash_signatures, dedup_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    components,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import get_executed_plan, settings, collect_sorted_tuples


def shingles(line):
    line = line.strip().lower()
    return {line[start : start + 10] for start in range(max(len(line) - 9, 1))}


def test_keeps_first_line_of_each_connected_component(spark):
    rng = random.Random(7)
    lines = [
        replace_random_words(
            generate_text(n % 25, 12 + 2 * (n % 25)), n, rng.randrange(4)
        )
        for n in range(300)
    ]
    lines += [
        replace_random_words(generate_text("hot", 60), n, n % 5) for n in range(100)
    ] + ["Menu", " MENU\r"] * 10
    rng.shuffle(lines)
    roots = components(
        [*map(shingles, lines)], lambda a, b: len(a & b) >= 0.8 * len(a | b)
    )
    line_ranges = [range(start, start + 6) for start in range(0, len(lines), 6)]
    df = documents(
        spark, ["\n".join(lines[i] for i in line_range) for line_range in line_ranges]
    )
    retained_lines = [
        [lines[i] for i in line_range if roots[i] == i] for line_range in line_ranges
    ]
    # With this many bands, LSH misses no edges, so verification and union-find can be checked exactly.
    result = dedup_lines(df, bands=16, band_size=2)
    expected = [
        (n, "\n".join(doc_lines), 6, 6 - len(doc_lines))
        for n, doc_lines in enumerate(retained_lines)
    ]
    assert (
        collect_sorted_tuples(result, "doc_id", "text", "n_lines", "n_removed")
        == expected
    )
    assert len(set(roots)) < 0.7 * len(set(lines))
    assert "Python" not in get_executed_plan(result)
    default_output = [
        line for row in dedup_lines(df).collect() for line in row.text.splitlines()
    ]
    assert {
        line.rstrip("\r") for doc_lines in retained_lines for line in doc_lines
    } <= set(default_output)
    assert len(default_output) - len(set(roots)) <= 0.02 * (
        len(set(lines)) - len(set(roots))
    )


def test_handles_edge_cases_and_preserves_blank_lines_and_extra_columns(spark):
    extra_rows = [(12, "word\n\nfresh\n \nsame"), (None, "Fresh")]
    result = dedup_lines(
        documents(spark, [*EDGE_CASE_DOCUMENTS, *extra_rows], clashing=True)
    ).collect()
    changed = {(row.doc_id, row.text, *row[-2:]) for row in result if row.n_removed}
    assert changed == {
        (5, "ÉCOLE\u00a0école 😀😀 \x00 #a* <b>\r\nsame\n \n", 4, 2),
        (11, "", 1, 1),
        (12, "\nfresh\n ", 3, 2),
        (None, "", 1, 1),
    }
    unchanged = [
        (row.doc_id, row.text, row.source) for row in result if not row.n_removed
    ]
    expected = {row for row in EDGE_CASE_DOCUMENTS if row[0] not in (5, 11)}
    assert sorted(unchanged, key=str) == sorted(expected, key=str)
    assert {row[5:-2] for row in result} == {CONFLICTING_COLUMNS}


def test_deduplicates_document_with_many_lines(spark):
    lines = [generate_text(seed, 4) for seed in range(1_000)] * 200
    (row,) = dedup_lines(documents(spark, ["\n".join(lines)])).collect()
    assert (row.text, row.n_removed) == ("\n".join(lines[:1_000]), 199_000)


def dedup_recall(spark, groups):
    """Return, per group, the fraction of near-duplicate pairs whose second line is removed."""
    pairs = [pair for group in groups for pair in group]
    shingle_pairs = [(shingles(left), shingles(right)) for left, right in pairs]
    assert all(
        len(left & right) / len(left | right) >= 0.8 for left, right in shingle_pairs
    )
    result = dedup_lines(documents(spark, ["\n".join(pair) for pair in pairs]))
    deduped_texts = {row.text for row in result.collect()}
    return [
        sum(first in deduped_texts for first, _ in group) / len(group)
        for group in groups
    ]


def test_detects_near_duplicates_of_repetitive_lines(spark):
    def make_pair(seed, repeats):
        line = " ".join([generate_text((seed, repeats), 25)] * repeats)
        return line, f"{generate_text(('front', seed), 2)} {line}"

    groups = [[make_pair(seed, repeats) for seed in range(100)] for repeats in (10, 50)]
    assert min(dedup_recall(spark, groups)) >= 0.99


def test_recall_at_threshold_is_high_for_short_and_long_lines(spark):
    rng = random.Random(3)

    def make_pair(length):
        # Synthetic line of random letters. Truncating it removes up to 20% of its shingles.
        line = "".join(rng.choices(ascii_lowercase, k=length))
        return line, line[: -((length - 9) // 5)]

    groups = [
        [make_pair(length) for _ in range(3_000)]
        for length in (14, 19, 24, 29, 39, 59, 209)
    ]
    assert min(dedup_recall(spark, groups)) >= 0.975


def test_signatures_aggregate_blocks_and_match_per_shingle_minhash(spark, monkeypatch):
    texts = [
        generate_text(size, 80).lower().replace(" ", "é")[:size]
        for size in range(1, 140)
    ]
    lines = spark.createDataFrame([*enumerate(texts)] * 2, "id bigint, content string")
    shingle_rows = [
        (n, shingle.encode("utf-16le"))
        for n, text in enumerate(texts)
        for shingle in shingles(text)
    ]
    min_hashes = [
        F.expr(f"min(shiftrightunsigned(xxhash64(shingle), 33) * {factor} % {2**32})")
        for factor in random.Random(0).sample(range(1, 2**32, 2), 32)
    ]
    buckets = F.array(
        *(F.xxhash64(F.lit(band), *min_hashes[band::8]) for band in range(8))
    )
    by_line = spark.createDataFrame(shingle_rows, "id bigint, shingle binary").groupBy(
        "id"
    )
    original_group_by = type(lines).groupBy
    row_counts = []

    def group_by_spy(df, *keys):
        row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(lines), "groupBy", group_by_spy)
    assert collect_sorted_tuples(
        _compute_minhash_signatures(lines, 10, 8, 4)
    ) == collect_sorted_tuples(by_line.agg(F.lit(2), buckets))
    assert 0 < sum(row_counts) < len(shingle_rows) / 8


def test_signature_plan_compares_hashes_pairwise_without_chaining(spark):
    lines = spark.createDataFrame(
        [(1, generate_text("line", 20))], "id bigint, content string"
    )
    with settings(spark, {"spark.sql.debug.maxToStringFields": 100}):
        plan = get_executed_plan(_compute_minhash_signatures(lines, 10, 8, 4))
    (aggregates,) = (line for line in plan.splitlines() if "partial_count" in line)
    product_pattern = r"\(value\d+#\d+ \* -?\d+\)"
    assert (
        len(
            set(
                re.findall(
                    rf"~least\({product_pattern}, {product_pattern}\)", aggregates
                )
            )
        )
        == 32 * 32 // 2
    )
