"""Test the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from burdenhouse.catalog import get_all_queries
from burdenhouse.plans.extraction.tally import aggregate_dumps
from burdenhouse.plans.feed.records import current_records, read_resolved_feed, sift
from burdenhouse.sources.dump_layouts import DUMP_COUNTRIES
from burdenhouse.sources.dumps import packed_dump_rows, read_dump_rows
from burdenhouse.sources.exports import packed_export_lines
from burdenhouse.sources.tables import read_table
from tests.support import get_executed_plan, settings

QUERIES = get_all_queries()


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "usa_location_burden",
        "usa_attribution_gaps",
        "usa_filter_losses",
        "usa_uncertainty_ranges",
        "deu_area_burden",
        "deu_rate_conflicts",
        "fact_duplicate_cells",
        "fact_row_counts",
    ],
)
def test_query_shuffles_partial_aggregates_once_without_joins(spark, small_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    (exchange_child,) = re.findall(r"Exchange .*\n(.*)", plan)
    assert "HashAggregate" in exchange_child and "partial_" in exchange_child
    assert "Join" not in plan and "Python" not in plan


def test_duplicate_cells_partial_aggregates_are_ordered_count_min_max(spark, small_dir):
    plan = get_executed_plan(QUERIES["fact_duplicate_cells"](spark, small_dir))
    assert re.findall(r"partial_(\w+)", plan) == ["count", *["min"] * 3, *["max"] * 3]


@pytest.mark.parametrize(
    "name",
    [
        "burden_report_wide",
        "warehouse_verify",
        "usa_risk_comparison",
        "burden_cube",
        "fact_coverage_gaps",
        "fact_double_count_audit",
        "region_year_change",
    ],
)
def test_facts_are_scanned_once_with_filter_pushdown_and_column_pruning(
    spark, small_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    (scan,) = find_file_scans(plan, "fact_burden")
    assert "LessThanOrEqual(year_id,11)" in scan and "fact_id" not in scan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_country_filter_is_pushed_down(spark, small_dir):
    (scan,) = find_file_scans(
        get_executed_plan(QUERIES["usa_lung_cancer_trend"](spark, small_dir)),
        "fact_burden",
    )
    assert "EqualTo(country_id,4)" in scan


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("warehouse_verify", "fact_burden", ["country_id"]),
        ("published_range_check", "fact_burden", ["country_id"]),
        ("lung_cancer_per_million", "fact_burden", ["country_id"]),
        ("usa_location_burden", "usa_fact_disease", ["cause_id"]),
        ("usa_attribution_gaps", "usa_fact_disease_risk", ["cause_id", "risk_id"]),
        ("usa_uncertainty_ranges", "usa_fact_disease_risk", ["cause_id", "risk_id"]),
    ],
)
def test_code_filters_are_pushed_down(spark, small_dir, name, table, columns):
    (scan,) = find_file_scans(get_executed_plan(QUERIES[name](spark, small_dir)), table)
    assert all(f"In({column}," in scan.split("PushedFilters")[1] for column in columns)


@pytest.mark.parametrize("settle", [current_records, sift])
def test_feed_is_scanned_once_without_sorting(spark, small_dir, settle):
    plan = get_executed_plan(settle(read_resolved_feed(spark, small_dir)))
    assert len(find_file_scans(plan, "burden_records")) == 1 and "Sort" not in plan


def test_drill_down_filters_are_pushed_down(spark, small_dir):
    plan = get_executed_plan(QUERIES["lung_cancer_female_detail"](spark, small_dir))
    (scan,) = find_file_scans(plan, "fact_burden")
    for filter_args in ("pair,smoking_lung_cancer", "year_id,5", "sex_id,2"):
        assert f"EqualTo({filter_args})" in scan


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("approx_source_profile", "usa_fact_disease_risk"),
        ("load_log", "burden_records"),
    ],
)
def test_two_branches_share_one_shuffle(spark, small_dir, name, table):
    assert (
        len(find_file_scans(get_executed_plan(QUERIES[name](spark, small_dir)), table))
        == 1
    )


@pytest.mark.parametrize(
    ("table", "parse"),
    [("dump_files", packed_dump_rows), ("csv_files", packed_export_lines)],
)
def test_normal_sized_files_are_parsed_without_shuffle(spark, small_dir, table, parse):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 64}):
        plan = get_executed_plan(parse(read_table(spark, small_dir, table)))
    assert "Exchange" not in plan and "Python" not in plan


def test_all_dumps_are_scanned_and_parsed_once_and_hash_aggregated(spark, small_dir):
    df = packed_dump_rows(read_table(spark, small_dir, "dump_files"))
    plan = get_executed_plan(aggregate_dumps(df, DUMP_COUNTRIES))
    assert len(find_file_scans(plan, "dump_files")) == 1
    # One call splits statements into rows; the other splits rows into fields.
    assert plan.count("regexp_extract_all(") == 2
    assert "Sort" not in plan and "Python" not in plan


def test_unpacked_dumps_are_shuffled_only_for_row_numbering(spark, tmp_path):
    (tmp_path / "dump.sql").write_text("INSERT INTO t VALUES (1);")
    df = read_dump_rows(spark, {"USA": str(tmp_path)}, numbered=False)
    assert "partitioning" not in get_executed_plan(df)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("burden_report_wide", ["country_name", "year"]),
        ("warehouse_verify", ["country_name", "year"]),
        ("lung_cancer_trend_by_country", ["country_name", "year"]),
        ("usa_lung_cancer_trend", ["year"]),
        ("usa_risk_comparison", ["year"]),
    ],
)
def test_reports_are_sorted(spark, odd_dir, as_if_large, name, order):
    sort_keys = [
        [row[column] for column in order]
        for row in QUERIES[name](spark, odd_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)
