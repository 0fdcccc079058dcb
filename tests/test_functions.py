import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from burdenhouse.functions import numbers, text
from burdenhouse.functions.literals import constant, code_to_label, lookup_code


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"id int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("id", function(F.col("value"))).collect())
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.read_integer,
            {" 2017\t": 2017, "+7": 7, "-007": -7, "9" * 9: 999_999_999},
        ),
        (
            text.read_integer,
            dict.fromkeys(["2017.0", "", "NULL", "1" * 10, "٣", "\xa07", None]),
        ),
        (
            text.read_number,
            {"7": 7.0, " 2.5\n": 2.5, ".5": 0.5, "-1e-7": -1e-7, "7.": 7.0},
        ),
        (
            text.read_number,
            dict.fromkeys(["NaN", "Infinity", "1d", "0x1p3", "1_000", "1,5", "."]),
        ),
        (
            text.read_code,
            {"1": 1, "426": 426, "01": None, "+1": None, " 1": None, "NULL": None},
        ),
        (
            text.sex_from_text,
            {"Male": "M", "FeMale": "F", "Male and female": "F", "All": "B"},
        ),
        (text.sex_from_text, {None: "B", "weiblich": "B", " males": "M"}),
        (
            text.age_group_from_range,
            {"5-9": "0-14", " 15-19 years": "15-49", "50-54": "50-69"},
        ),
        (
            text.age_group_from_range,
            {"70-74": "70+", "85+": None, "age 0-9": None, "0–9": None},
        ),
    ],
)
def test_text_parsing(spark, function, expected):
    assert apply_column_function(spark, function, expected) == list(expected.values())


def test_case_is_ignored_for_ascii_only(spark):
    actual = apply_column_function(
        spark,
        lambda column: text.contains_ignore_case(column, "swiss"),
        ["a SWISS", "Swiß"],
    )
    assert actual == [True, False]


def test_drop_invalid_bytes_matches_python_decoding(spark):
    # Synthetic invalid UTF-8: stray, truncated, overlong and surrogate sequences amid valid text.
    single_bytes = b"ab\x01\x80\xa0\xbd\xbf\xc0\xc3\xe0\xed\xef\xf0\xf4\x90\xff"
    fragments = [
        *(bytes([byte]) for byte in single_bytes),
        *map(str.encode, "å\ufffd\U0001f642"),
    ]
    rng = random.Random(1)
    samples = [
        b"".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)
    ]
    expected = [sample.decode(errors="ignore") for sample in samples]
    assert (
        apply_column_function(spark, text.drop_invalid_bytes, samples, "binary")
        == expected
    )


def test_measures_round_half_up_from_shortest_decimal_repr(spark):
    rng = random.Random(2)
    ties = [
        float(f"{rng.randrange(10 ** rng.randrange(1, 15))}5e-3") for _ in range(20_000)
    ]
    values = [0.125, 1.005, 2.675, -0.125, 9999999999999.994, *ties]
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]
    assert (
        apply_column_function(spark, numbers.to_measure, values, "double") == expected
    )


def test_overflowing_and_non_finite_measures_are_null(spark):
    values = [9999999999999.996, -1e13, float("nan"), float("inf")]
    assert (
        apply_column_function(spark, numbers.to_measure, values, "double") == [None] * 4
    )


@pytest.mark.parametrize("scale", [1000, 1_000_000])
def test_division_avoids_double_rounding(spark, scale):
    rng = random.Random(3)
    cents = [(5, 10_000), (-5, 10_000), (5, -10_000), (0, -3)]
    cents += [(5 * 10**14 - 1, 10**18), (10**22, 7)]
    cents += [
        (rng.randrange(-(10**9), 10**9), rng.randrange(1, 10**9)) for _ in range(300)
    ]
    pairs = [
        (Decimal(part) / 100, Decimal(total) / 100) for part, total in [*cents, (1, 0)]
    ]
    exact_quotients = [Fraction(scale * part, total) for part, total in cents]
    expected = [
        int(value + Fraction(1 if value > 0 else -1, 2)) for value in exact_quotients
    ]
    actual = apply_column_function(
        spark,
        lambda pair: numbers.divide_and_round(pair["part"], pair["total"], scale),
        pairs,
        "struct<part: decimal(25,2), total: decimal(25,2)>",
    )
    assert actual == [*expected, None]


def test_constants_round_trip_through_quoting(spark):
    value = {"it's": [1.5, 1e-300, float("inf")], "a\\b": [None]}
    assert spark.range(1).select(constant(value)).first()[0] == value


def test_unmapped_codes_return_null(spark):
    codes = [1, 2, 0, -1, 2**31 - 1, None]
    assert apply_column_function(
        spark, lambda code: lookup_code(code, {1: "a"}), codes, "int"
    ) == ["a", *[None] * 5]
    labels = {"low": (1, 2), "high": 2**31 - 1}
    actual = apply_column_function(
        spark, lambda code: code_to_label(code, labels), codes, "int"
    )
    assert actual == ["low", "low", None, None, "high", None]
