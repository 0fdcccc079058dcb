"""Small synthetic cases with hand-calculated results, covering nulls, ties and overlaps."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from burdenhouse.catalog import get_all_queries
from burdenhouse.model import COUNTRIES, SMOKING
from tests.support import collect_sorted_tuples, write_tables
from tests.test_feed import make_record

CHE, DEU, SWE, USA = range(1, 5)
MEN, WOMEN, BOTH = range(1, 4)
ALL_AGES = 5


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given facts and tables. Countries 1 and 5 share a name."""

    def run_query(query_name, *facts, **tables):
        countries = [*COUNTRIES, (5, "XCH", "Switzerland")]
        country_rows = [
            dict(country_id=key, country_code=code, country_name=name)
            for key, code, name in countries
        ]
        fact_rows = [{**fact, "fact_id": fact_id} for fact_id, fact in enumerate(facts)]
        data_dir = write_tables(
            tmp_path, dim_country=country_rows, fact_burden=fact_rows, **tables
        )
        return get_all_queries()[query_name](spark, data_dir)

    return run_query


def make_fact(
    total, attributable=None, country=USA, region=1, sex=MEN, age=1, year=2017
):
    return {
        "pair": SMOKING.name,
        "country_id": country,
        "region_id": region,
        "sex_id": sex,
        "age_group_id": age,
        "year_id": year - 2012,
        "total_deaths": None if total is None else Decimal(str(total)),
        "attributable_deaths": (
            None if attributable is None else Decimal(str(attributable))
        ),
    }


def test_parent_cause_overlap_is_not_also_counted_as_age_overlap(run):
    lines = [
        "Bern,Male,15-19 years,Cardiovascular diseases,NA",
        "Bern,Male,15-19 years,Ischemic heart disease,1",
        "Bern,Male,20-24 years,Ischemic heart disease,2",
        "Bern,Male,15-49 years,Ischemic heart disease,4",
        "Bern,Male,70-74 years,Ischemic heart disease,8",
        "Bern,Female,20-24 years,Ischemic heart disease,16",
        "Uri,Male,All ages,Cardiovascular diseases,32",
        "Uri,Male,70+ years,Cardiovascular diseases,64",
        ",Male,All ages,Cardiovascular diseases,128",
    ]
    header = (
        "measure_name,metric_name,year,location_name,sex_name,age_name,cause_name,val"
    )
    files = [
        dict(
            file_id=file_id,
            export_kind="total",
            content=f"{header}\nDeaths,Number,2017,{line}",
        )
        for file_id, line in enumerate(lines)
    ]
    audit_df = run("che_overlap_audit", csv_files=files).drop("pair", "year")
    assert collect_sorted_tuples(audit_df) == [
        ("Bern", 31, 1, 2, 28),
        ("Uri", 96, 0, 64, 32),
    ]


def test_both_sexes_fact_overlaps_only_when_male_and_female_facts_exist(run):
    audit_df = run(
        "fact_double_count_audit",
        *(
            make_fact(1),
            make_fact(None, sex=WOMEN),
            make_fact(2, sex=BOTH),
            make_fact(2, sex=BOTH),
        ),
        *(make_fact(8, age=ALL_AGES), make_fact(16, sex=BOTH, age=ALL_AGES)),
        *(
            make_fact(32, region=2),
            make_fact(64, region=2, sex=BOTH),
            make_fact(128, region=None),
        ),
    )
    assert collect_sorted_tuples(audit_df) == [
        (SMOKING.name, "USA", 2017, 125, 4, 24, 97)
    ]


def test_coverage_gaps_treat_zero_as_present_and_null_as_missing(run):
    facts = (
        make_fact(0, year=2013),
        make_fact(None, year=2015),
        make_fact(5, sex=None),
        make_fact(5, year=2022),
    )
    gaps_df = run("fact_coverage_gaps", *facts, dim_region=[dict(region_id=1)])
    assert collect_sorted_tuples(gaps_df, "from_year", "to_year", "missing_years") == [
        *[(2013, 2023, 11)] * 3,
        *[(2014, 2016, 3), (2018, 2021, 4), (2023, 2023, 1)],
    ]


def test_splits_only_all_age_facts_without_age_breakdown(run):
    split_df = run(
        "all_age_split",
        *(
            make_fact(100, 20, region=2, age=ALL_AGES),
            make_fact(8, region=3, age=ALL_AGES),
        ),
        *(
            make_fact(10),
            make_fact(30, age=4),
            make_fact(50, age=ALL_AGES),
            make_fact(0, region=3, age=2),
        ),
        make_fact(70, region=2, sex=WOMEN, age=ALL_AGES),
    )
    assert collect_sorted_tuples(split_df) == [
        *[(0, "0-14", 25, 5), (0, "70+", 75, 15)],
        *[(1, "0-14", 2, None), (1, "70+", 6, None)],
    ]


def test_cube_distinguishes_all_ages_group_from_age_rollup(run):
    facts = (
        make_fact(0, 1),
        make_fact(8, age=ALL_AGES),
        make_fact(None, age=ALL_AGES),
        make_fact(99, sex=BOTH),
    )
    cube_rows = collect_sorted_tuples(run("burden_cube", *facts).drop("pair"))
    assert len(cube_rows) == 8 * 3
    assert [
        row[2:] for row in cube_rows if row[:2] == ("*", "*") and row[3] == "2017"
    ] == [
        ("*", "2017", 3, 8, 1, 0.125),
        ("0-14", "2017", 1, 0, 1, None),
        ("ALL", "2017", 2, 8, None, None),
    ]


def test_ranks_regions_within_country_and_breaks_ties_by_lowest_id(run):
    populations = {1: 2_000, 2: 1_000, 3: 1_000, 4: 0, 5: 1_000}
    ranking_df = run(
        "region_rate_ranking",
        *(
            make_fact(9, 1),
            make_fact(9, 1, sex=WOMEN),
            make_fact(9, 50, sex=BOTH),
            make_fact(9, 1, region=2),
        ),
        *(make_fact(9, 5, region=3), make_fact(9, 9, region=4), make_fact(9, region=5)),
        dim_region=[
            dict(region_id=key, country_id=SWE, population=population)
            for key, population in populations.items()
        ],
    )
    assert collect_sorted_tuples(ranking_df.drop("pair", "year")) == [
        (1, "SWE", 2, 1_000, 2, 2_000),
        (2, "SWE", 1, 1_000, 3, 2_000),
        (3, "SWE", 5, 5_000, 1, 2_000),
    ]


def test_correlation_uses_mean_exposure_and_last_valid_rate(run):
    exposures = [("a", 0), ("a", 2), ("b", 2), ("c", 3), ("c", -9), ("d", 7)]
    rates = [("a", 50), ("a", 1), ("b", 3), ("b", None), ("c", 2), (None, 4)]
    indicators = [
        *(
            ("lm_tobaco", sex, *exposure)
            for sex in ("male", "FeMale")
            for exposure in exposures
        ),
        *(("dm_lung_cancer_sdr", "MALE", *rate) for rate in rates),
        *(("dm_lung_cancer_sdr", "female", area, 5) for area in "abc"),
    ]
    rows = [
        dict(
            row_no=row_no,
            source_table=table,
            sex=sex,
            country=area,
            value=value,
            year=2017,
        )
        for row_no, (table, sex, area, value) in enumerate(indicators)
    ]
    result_df = run("deu_exposure_correlation", deu_indicators=rows).drop("pair")
    assert collect_sorted_tuples(result_df) == [
        ("F", 3, 2, 5, None),
        ("M", 3, 2, 2, pytest.approx(0.5)),
    ]


def test_rate_ranking_uses_unrounded_sums_sorts_nulls_first_and_breaks_ties_by_code(
    run,
):
    facts = (
        make_fact(4.25, country=CHE),
        make_fact(83, country=DEU),
        make_fact(None, country=SWE),
        make_fact(162.99),
    )
    ranking_df = run(
        "lung_cancer_per_million",
        *facts,
        make_fact(900, year=2018),
        make_fact(900, country=5),
    )
    assert ranking_df.drop("country_name").collect() == [
        ("SWE", None, None, 1),
        ("CHE", 4, 1, 2),
        ("DEU", 83, 1, 3),
        ("USA", 163, 0, 4),
    ]


def test_shares_group_by_country_name_and_round_half_away_from_zero(run):
    shares_df = run(
        "lung_cancer_attributable_share",
        *(
            make_fact(9_201, 7_360.8, country=DEU),
            make_fact(3_742, 2_806.5, country=SWE),
            make_fact(0, 5),
        ),
        *(make_fact(2_000, country=CHE), make_fact(None, -1, country=5)),
    )
    assert collect_sorted_tuples(
        shares_df, "country_name", "attributable_percentage"
    ) == [
        ("Germany", 80),
        ("Sweden", 75),
        ("Switzerland", Decimal("-0.1")),
        ("United States", None),
    ]


def test_resent_files_flags_only_non_empty_duplicates_from_same_source(run):
    payloads = [
        ("USA", b"a"),
        ("DEU", b"a"),
        ("USA", b"a"),
        ("USA", b""),
        ("USA", b""),
        ("USA", b"a"),
    ]
    files = [
        dict(file_id=file_id, country_code=code, content=content)
        for file_id, (code, content) in enumerate(payloads)
    ]
    resent_df = run("resent_files", dump_files=files)
    assert collect_sorted_tuples(resent_df, "file_id", "first_file_id") == [
        (2, 0),
        (5, 0),
    ]


def test_hierarchy_check_does_not_flag_descendant_of_cycle(run):
    parent_ids = {1: None, 2: 99, 3: 4, 4: 3, 5: 3, 6: 6}
    regions = [
        dict(region_id=key, parent_region_id=parent_id, country_id=USA)
        for key, parent_id in parent_ids.items()
    ]
    regions += [dict(region_id=7, parent_region_id=1, country_id=DEU)]
    assert collect_sorted_tuples(run("region_hierarchy_check", dim_region=regions)) == [
        (2, "unknown_parent", 99),
        *[(3, "cycle", 3), (4, "cycle", 3), (6, "cycle", 6)],
        (7, "foreign_parent", 1),
    ]


def test_vintages_distinguish_revisions_from_new_cells(run):
    march = datetime(2024, 3, 1)
    records = [
        *(
            make_record(1, total_deaths=5.0),
            make_record(2, total_deaths=10.0),
            make_record(2, total_deaths=10.0),
        ),
        make_record(3, issued_at=march, total_deaths=None),
        make_record(4, issued_at=march, total_deaths=3.0, sex_code="F"),
        make_record(5, issued_at=datetime(2024, 4, 1), sex_code="?"),
    ]
    vintages_df = run(
        "report_vintages", burden_records=records, dim_region=[dict(region_id=1)]
    )
    assert collect_sorted_tuples(
        vintages_df, "month", "cells", "total_deaths", "revised_deaths"
    ) == [
        (date(2024, 1, 1), 1, 10, 0),
        (date(2024, 3, 1), 2, 3, -10),
    ]
