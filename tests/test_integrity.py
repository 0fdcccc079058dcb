from decimal import Decimal
from itertools import product

from burdenhouse.model import CELL_KEY, MEASURES
from burdenhouse.plans.quality.integrity import fact_duplicate_cells
from tests.support import collect_sorted_tuples, write_tables

MAX_MEASURE = Decimal("9999999999999.99")


def make_fact(fact_id, measures=(None, None), **overrides):
    cell_key = {**dict.fromkeys(CELL_KEY, 1), "pair": "smoking_lung_cancer"}
    return {
        "fact_id": fact_id,
        **cell_key,
        **dict(zip(MEASURES, measures)),
        **overrides,
    }


def test_conflict_detection_uses_null_safe_equality(spark, tmp_path):
    measures = list(product([None, Decimal(0), MAX_MEASURE, -MAX_MEASURE], repeat=2))
    cells = list(enumerate(product(measures, repeat=2)))
    facts = [
        make_fact(region, values, region_id=region)
        for region, cell_measures in cells
        for values in cell_measures
    ]
    duplicates = fact_duplicate_cells(spark, write_tables(tmp_path, fact_burden=facts))
    expected = [(region, first != second) for region, (first, second) in cells]
    assert collect_sorted_tuples(duplicates, "region_id", "conflicting") == expected


def test_duplicates_include_identical_rows_and_unknown_codes_but_not_null_keys(
    spark, tmp_path
):
    facts = [make_fact(1, **{column: None}) for column in CELL_KEY] * 2
    facts += [
        make_fact(2),
        *(make_fact(fact_id, pair="", year_id=-1) for fact_id in (5, 3, 3, None)),
    ]
    duplicates = fact_duplicate_cells(spark, write_tables(tmp_path, fact_burden=facts))
    assert collect_sorted_tuples(duplicates) == [("", 1, 1, 1, 1, -1, 4, 3, 5, False)]
