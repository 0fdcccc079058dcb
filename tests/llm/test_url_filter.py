import itertools
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from burdenhouse.llm.queries import url_verdicts
from burdenhouse.llm.url_filter import (
    Segmenter,
    has_unwanted_host,
    classify_urls,
    parse_urls,
    train_url_model,
)
from tests.llm.support import write_corpus
from tests.support import collect_sorted_tuples

RULES_SCHEMA = "host string, path string, verdict string"


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=8))
def test_viterbi_finds_minimum_cost_segmentation(text):
    segmenter = Segmenter({"a": 900, "ab": 5_000, "bc": 70, "cab": 3_000, "bb": 1})
    separator_combos = itertools.product(("", " "), repeat=len(text))
    splits = (
        "".join(map("".join, zip(text, separators))).split()
        for separators in separator_combos
    )
    min_cost = min(sum(map(segmenter.cost, words)) for words in splits)
    actual = segmenter.split(text)
    assert ("".join(actual), sum(map(segmenter.cost, actual))) == (
        text,
        pytest.approx(min_cost),
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    # All URLs are synthetic test data.
    cases = {
        "https://A.Example.NET/en/X?q=/de/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/#a/b": ("planet", "/", None, "allow"),
        "x://É.org/fr/\n://b.net/": ("É.org", "/fr/\n://b.net/", "org/fr/", "allow"),
        "://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        f"://{'a.' * 9_000}net/": (f"{'a.' * 9_000}net", "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [dict(page_id=page_id, url=url) for page_id, url in enumerate(cases)]
    verdicts = url_verdicts(spark, write_corpus(tmp_path, pages=pages + pages[-1:]))
    actual = collect_sorted_tuples(
        verdicts, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == [*cases.values(), cases[None]]


def test_blocks_unwanted_sample_hosts_without_matching_rule(spark, sample_dir):
    unmatched_rows = url_verdicts(spark, sample_dir).filter("rule IS NULL").collect()
    verdicts = {("-" in row.host, row.verdict) for row in unmatched_rows}
    assert verdicts == {(True, "block"), (False, "allow")}


def test_classifies_concatenated_hostnames_by_segmented_words(spark, as_if_large):
    segmenter = Segmenter(
        dict.fromkeys(["lucky", "spin", "casino", "garden", "news", "test"], 50)
    )

    def make_parsed_urls(*hosts):
        rows = [(n, f"http://{host}.test/", "x", "x") for n, host in enumerate(hosts)]
        return parse_urls(
            spark.createDataFrame(rows, ["page_id", "url", "host", "row"]), segmenter
        )

    train_df = make_parsed_urls(*["luckyspincasino"] * 3, *["gardennews"] * 9)
    rules = spark.createDataFrame([(None, "/", "block")], RULES_SCHEMA)
    model = train_url_model(train_df, has_unwanted_host())
    result = classify_urls(
        make_parsed_urls("spin24lucky", "newsgarden", "qqq"), rules, model
    )
    spam, benign, unknown = result.orderBy("page_id").collect()
    assert (spam.host_words, spam.verdict) == (["spin", "lucky", "test"], "block")
    assert benign.verdict == unknown.verdict == "allow"
    odds = 4 / 10 * (3 / 13 + 1 / 41) / (9 / 28 + 1 / 41)
    assert math.isclose(unknown.block_chance, odds / (1 + odds))


def test_rare_word_stays_in_vocabulary_regardless_of_frequency_rank(spark, tmp_path):
    # The page and its URL are synthetic test data.
    common_words = " ".join(map("".join, itertools.product("bdfghjk", repeat=6)))
    html = f"{common_words} {common_words} {'casino us ' * 50} casinous"
    pages = [dict(page_id=1, url="http://casinous.example/casinous", html=html)]
    (row,) = url_verdicts(spark, write_corpus(tmp_path, pages=pages)).collect()
    assert (row.host_words, row.path_words) == (["casinous", "example"], ["casinous"])
