import warnings
from decimal import Decimal

import pytest

from burdenhouse.errors import (
    ConstraintViolationError,
    MissingSource,
    RejectedLoadWarning,
)
from burdenhouse.model import PAIRS, SMOKING
from burdenhouse.plans.reports.countries import warehouse_verify
from burdenhouse.plans.warehouse.load import (
    Warehouse,
    load_warehouse,
    publish_records,
    warehouse_refresh,
)
from burdenhouse.plans.warehouse.migration import warehouse_migration
from burdenhouse.plans.warehouse.star import (
    DIMENSIONS,
    create_warehouse,
    build_country_dimension,
)
from burdenhouse.plans.warehouse.views import query_published, warehouse_adhoc_sql
from burdenhouse.sinks.locations import Location
from burdenhouse.sources.raw_files import PackedFiles
from burdenhouse.sources.tables import SCHEMAS
from tests.raw_examples import write_raw_files
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples, write_tables

RECORD_SCHEMA = (
    "pair string, country_code string, sex_code string, age_group_code string, year int, "
    "total_deaths double, attributable_deaths double"
)


def records(spark, *rows):
    """Build male lung cancer records from (country code, year, total deaths) tuples."""
    full_rows = [
        (SMOKING.name, code, "M", "ALL", year, total, 1.0) for code, year, total in rows
    ]
    return spark.createDataFrame(full_rows, RECORD_SCHEMA)


def totals(store):
    return collect_sorted_tuples(
        Warehouse.of(store.current()).facts, "fact_id", "total_deaths"
    )


@pytest.fixture
def loaded(spark, store):
    publish_records(records(spark, ("SWE", 2017, 7.0)), store)
    return store


def test_load_overwrites_facts_and_returns_report_and_row_counts(
    spark, tmp_path, loaded
):
    warehouse = load_warehouse(PackedFiles(spark, write_raw_files(tmp_path)), loaded)
    assert warehouse.report.collect() == [
        ("Germany", 2017, 21165, 16932, 0, 0, 0, 0, 0, 0),
        ("Sweden", 2017, 3742, 2807, 0, 0, 0, 0, 0, 0),
        ("Switzerland", 2017, 0, 0, 42, 5, 0, 0, 0, 0),
        ("United States", 2017, 0, 0, 120, 12, 0, 0, 0, 0),
    ]
    assert [count for _, count in warehouse.row_counts.collect()] == [3, 3, 0, 1, 7]
    first_fact_sql = "SELECT cvd_deaths, attributable_deaths FROM fact_bmi_cardiovascular WHERE fact_id = 1"
    assert query_published(loaded.current(), first_fact_sql).collect() == [
        (120, Decimal("12.13"))
    ]


def test_fact_ids_follow_load_order(spark, store):
    rows = [
        (code, 2017, float(index))
        for index, code in enumerate(["CHE", "SWE", "DEU", "USA"])
    ]
    publish_records(records(spark, *rows), store)
    assert totals(store) == [(1, 3), (2, 2), (3, 1), (4, 0)]


def test_unknown_codes_are_rejected_without_failing_load(spark, store, caplog):
    invalid_rows = [
        ("NOR", 2017, 1e20),
        *[("USA", year, 1.0) for year in (1990, 1991, 1992)],
    ]
    publish_records(records(spark, ("USA", 2017, 1.005), *invalid_rows), store)
    assert totals(store) == [(1, Decimal("1.01"))]
    assert "4 records rejected" in caplog.text
    assert "1991" in caplog.text and "1992" not in caplog.text


@pytest.mark.parametrize(
    ("rows", "rule"),
    [
        ([("USA", 2017, 1.0), ("USA", 2017, 2.0)], "repeated cell"),
        ([("USA", 2017, 1e13)], "measure does not fit"),
    ],
)
def test_constraint_violation_publishes_nothing(spark, loaded, rows, rule):
    with pytest.raises(ConstraintViolationError, match=rule):
        publish_records(records(spark, *rows), loaded)
    assert totals(loaded) == [(1, 7)]


def test_refresh_rejects_multiple_registry_ids_for_same_year(spark, tmp_path, loaded):
    duplicate_year_sql = "INSERT INTO rok VALUES (2,2017); INSERT INTO disease_data VALUES (4,2,12,1,2,0,1)"
    data_dir = write_raw_files(tmp_path, SWE=duplicate_year_sql)
    with pytest.warns(RejectedLoadWarning, match="repeated cell") as caught_warnings:
        warnings.simplefilter("default")
        for _ in range(2):
            report_df = warehouse_refresh(spark, data_dir, output=str(loaded))
    assert [warning.category for warning in caught_warnings].count(
        RejectedLoadWarning
    ) == 2
    assert report_df.isEmpty() and len(report_df.columns) == 10
    assert totals(loaded) == [(1, 7)]


def test_missing_source_fails_before_any_write(spark, tmp_path, store):
    with pytest.raises(MissingSource, match="SWE"):
        load_warehouse(
            PackedFiles(spark, write_raw_files(tmp_path, without="SWE")), store
        )
    assert not store.root.exists()


def test_load_interrupted_at_commit_can_be_retried(spark, loaded, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    new_records_df = records(spark, ("USA", 2017, 9.0))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "create_text", raise_interrupt)
        publish_records(new_records_df, loaded)
    assert totals(loaded) == [(1, 7)]
    publish_records(new_records_df, loaded)
    assert totals(loaded) == [(1, 9)]


def test_recreating_warehouse_truncates_fact_tables(spark, loaded):
    create_warehouse(loaded, build_country_dimension(spark))
    assert set(loaded.current().tables) == {
        *DIMENSIONS,
        *(pair.fact_table for pair in PAIRS),
    }
    assert totals(loaded) == []
    for pair in PAIRS:
        (part,) = loaded.current().parts(pair.fact_table)
        written_df = spark.read.parquet(f"{loaded}/{part}")
        assert (pair.deaths_column, "decimal(15,2)") in written_df.dtypes


@pytest.mark.parametrize(
    "second", [(2, "USA", "b"), (2, None, "b"), (1, "DEU", "b"), (2, "DEU", None)]
)
def test_country_dimension_enforces_not_null_and_unique_constraints(
    spark, store, second
):
    countries_df = spark.createDataFrame(
        [(1, "USA", "a"), second], SCHEMAS["dim_country"]
    )
    with pytest.raises(ConstraintViolationError):
        create_warehouse(store, countries_df)
    assert store.current().number == 0


def test_overlong_country_code_is_logged(spark, store, caplog):
    create_warehouse(
        store, spark.createDataFrame([(1, "USAX", "a")], SCHEMAS["dim_country"])
    )
    assert "1 countries have an overlong code or name" in caplog.text


def test_migration_quarantines_invalid_rows_and_their_dependents(
    spark, tmp_path, store
):
    countries = [(1, "USA", None), (2, "USA", ""), (3, "USA", "c"), (4, "ÄÖÜ ", "d")]
    regions = [(1, 1, "R"), (2, 2, "R"), (3, 2, "R"), (4, None, "R" * 21)]
    base_fact = dict(
        pair=SMOKING.name,
        country_id=2,
        region_id=2,
        sex_id=1,
        age_group_id=5,
        year_id=1,
    )
    fact_overrides = [
        {"pair": "x"},
        {"country_id": 3},
        {"region_id": 3},
        {"year_id": None},
        {},
        {},
    ]
    data_dir = write_tables(
        tmp_path,
        dim_country=[
            dict(country_id=key, country_code=code, country_name=name)
            for key, code, name in countries
        ],
        dim_region=[
            dict(
                region_id=region_id,
                country_id=country_id,
                region_code=code,
                region_name="r",
            )
            for region_id, country_id, code in regions
        ],
        fact_burden=[
            {**base_fact, "fact_id": fact_id, **overrides}
            for fact_id, overrides in enumerate(fact_overrides)
        ],
    )
    migration_results = collect_sorted_tuples(
        warehouse_migration(spark, data_dir, output=str(store))
    )
    assert [reason for _, _, reason in migration_results] == [
        *("name_null", None, "code_repeated", "code_too_long"),
        *("country", None, "code_repeated", "code_too_long"),
        *("pair", "country", "region", "year", None, "cell_repeated"),
    ]
    assert totals(store) == [(4, None)]
    quarantined_rows = collect_sorted_tuples(
        store.current().read("quarantined_dim_country")
    )
    assert quarantined_rows[0] == (*countries[0], "name_null")


def test_outer_joins_over_views_match_verification_report(spark, small_dir):
    subqueries = [
        f"(SELECT country_id, year_id, sum({pair.deaths_column}) AS {pair.report_suffix}"
        f" FROM {pair.fact_table} GROUP BY ALL)"
        for pair in PAIRS
    ]
    joins = "".join(
        f" FULL JOIN {subquery} USING (country_id, year_id)"
        for subquery in subqueries[1:]
    )
    columns = ", ".join(f"round(coalesce({pair.report_suffix}, 0))" for pair in PAIRS)
    statement = f"""
        SELECT country_name, year, {columns} FROM {subqueries[0]} {joins}
        JOIN dim_country USING (country_id) JOIN dim_year USING (year_id)
        WHERE country_code IN ('CHE', 'DEU', 'SWE', 'USA') ORDER BY 1, 2
    """
    actual_rows = warehouse_adhoc_sql(spark, small_dir, statement=statement).collect()
    assert actual_rows and actual_rows == warehouse_verify(spark, small_dir).collect()


def test_default_statement_includes_all_facts_with_valid_dimension_keys(spark, odd_dir):
    country_totals_df = (
        warehouse_adhoc_sql(spark, odd_dir).groupBy("country_code").sum("total_deaths")
    )
    expected_sql = f"""
        SELECT country_code, sum(total_deaths) FROM fact_burden JOIN dim_country USING (country_id)
        WHERE sex_id BETWEEN 1 AND 3 AND age_group_id BETWEEN 1 AND 5 AND year_id BETWEEN 1 AND 11
          AND pair IN {tuple(pair.name for pair in PAIRS)}
        GROUP BY ALL
    """
    assert_same_rows(country_totals_df, run_sql(odd_dir, expected_sql))
