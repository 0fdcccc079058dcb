import logging

import pytest

from burdenhouse.errors import MissingSource, MalformedRowsError
from burdenhouse.model import RECORD_COLUMNS
from burdenhouse.plans.extraction.archive import che_folder_extract
from burdenhouse.plans.extraction.landing import dump_landing
from burdenhouse.plans.extraction.lineage import record_lineage
from burdenhouse.plans.extraction.records import (
    Extraction,
    che_extract,
    deu_extract,
    extract_records,
    usa_extract,
)
from burdenhouse.plans.quality.files import dump_strict_check
from burdenhouse.sources.raw_files import PackedFiles
from tests.raw_examples import write_raw_files
from tests.support import assert_same_rows, collect_sorted_tuples, write_tables


def test_extraction_applies_country_specific_rules(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "burdenhouse")
    records = extract_records(
        PackedFiles(spark, write_raw_files(tmp_path)), strict=True
    )
    expected = [
        # Totals include only causes with an attributable row; an empty value is read as 0.
        ("bmi_cardiovascular", "USA", "M", "15-49", 2017, 120.0, 12.125),
        ("alcohol_cirrhosis", "USA", "B", "50-69", 2017, 0.0, 0.0),
        # The last rate is used; a record with no population is kept with zero deaths.
        ("smoking_lung_cancer", "DEU", "F", "ALL", 2017, 21165.0, 16932.0),
        ("smoking_lung_cancer", "DEU", "M", "ALL", 2017, 0.0, 0.0),
        # A suppressed count is not subtracted; the year comes from the last lookup row.
        ("smoking_lung_cancer", "SWE", "F", "ALL", 2017, 3742.0, 2806.5),
        # All totals are included; an attributable row with no matching total is dropped.
        ("bmi_cardiovascular", "CHE", "M", "ALL", 2017, 42.0, 4.5),
        ("bmi_cardiovascular", "CHE", "F", "0-14", 2017, 0.0, 0.0),
    ]
    assert_same_rows(
        records.select(*RECORD_COLUMNS),
        [dict(zip(RECORD_COLUMNS, row, strict=True)) for row in expected],
    )
    assert "USA parsed fact_disease: 4" in caplog.messages
    assert "CHE filtered attributable: 2" in caplog.messages
    assert "DEU extracted smoking_lung_cancer: 2" in caplog.messages


def test_malformed_rows_are_quarantined_unless_strict(spark, tmp_path, caplog):
    bad_sql = "INSERT INTO dm_lung_cancer_sdr VALUES ('DEU','Female',2017,''),('DEU','Male','x',1)"
    input_dir = write_raw_files(tmp_path, DEU=bad_sql)
    assert collect_sorted_tuples(deu_extract(spark, input_dir), "total_deaths") == [
        (0,),
        (pytest.approx(21165),),
    ]
    assert "2 in DEU dm_lung_cancer_sdr" in caplog.text
    with pytest.raises(MalformedRowsError):
        deu_extract(spark, input_dir, strict=True)
    violations = collect_sorted_tuples(
        dump_strict_check(spark, input_dir), "row_no", "field", "raw_text"
    )
    assert violations == [(7, "measure", ""), (8, "year", "x")]
    assert "a strict load may not start" in caplog.text


def test_strict_mode_ignores_unused_fields(spark, tmp_path):
    input_dir = write_raw_files(
        tmp_path, USA="INSERT INTO `fact_disease` VALUES (9,2,1,8,493,1,NULL,1)"
    )
    assert dump_strict_check(spark, input_dir).isEmpty()
    assert usa_extract(spark, input_dir, strict=True).count() == 2


def test_quarantined_rows_and_strict_violations_are_counted_separately(spark, odd_dir):
    metrics = Extraction.read(PackedFiles(spark, odd_dir)).metrics.filter(
        "row_count > 0"
    )
    quarantine_counts, violation_counts = (
        collect_sorted_tuples(metrics.filter(metrics.stage == stage).drop("stage"))
        for stage in ("set_aside", "stops_strict")
    )
    table_key = ("country_code", "table_name")
    landing = dump_landing(spark, odd_dir).filter("unreadable_rows > 0")
    violations = dump_strict_check(spark, odd_dir).dropDuplicates(["file_id", "row_no"])
    assert quarantine_counts == collect_sorted_tuples(
        landing, *table_key, "unreadable_rows"
    )
    assert (
        violation_counts
        == collect_sorted_tuples(violations.groupBy(*table_key).count())
        != quarantine_counts
    )


def test_lineage_lists_only_contributing_source_rows(spark, tmp_path):
    lineage = record_lineage(spark, write_raw_files(tmp_path))
    assert collect_sorted_tuples(
        lineage, "path", "sex_code", "role", "source_rows", "value_sum"
    ) == [
        ("DEU", "F", "population", 2, 83e6),
        ("DEU", "F", "rate", 1, 25.5),
        ("DEU", "M", "rate", 1, 5),
        ("SWE", "F", "total", 2, 3742),
        ("USA", "B", "attributable", 1, 0),
        ("USA", "M", "attributable", 2, 12.125),
        ("USA", "M", "total", 2, 120),
        ("attributable", "M", "attributable", 1, 4.5),
        ("total", "F", "total", 1, 0),
        ("total", "M", "total", 2, 42),
    ]


def test_missing_export_kind_raises(spark, tmp_path):
    with pytest.raises(MissingSource, match="attributable"):
        che_extract(spark, write_raw_files(tmp_path, without="attributable"))


def test_archive_files_without_a_risk_column_are_reported(spark, tmp_path, caplog):
    header = "location_name,measure_name,year,sex_id,age_id,cause_id,val"
    line = "Swiss Confederation,Deaths,2018,3,17,509,2.5,380"
    contents = {
        "exports/estimates-1.csv": f"{header},rei_id\n{line}\n{line}",
        "exports/estimates-2.csv": header,
        "exports/draft-3.csv": f"{header},rei_id\n{line}",
    }
    files = [
        dict(file_id=file_id, export_kind="archive", path=path, content=content)
        for file_id, (path, content) in enumerate(contents.items())
    ]
    records = che_folder_extract(spark, write_tables(tmp_path, csv_files=files))
    assert records.collect() == [
        ("pollution_respiratory", "CHE", "B", "15-49", 2018, 5.0, 5.0)
    ]
    assert "1 files skipped" in caplog.text and "exports/estimates-2.csv" in caplog.text


def test_landing_tables_have_named_typed_columns_and_preserve_source_order(
    spark, tmp_path, store
):
    bad_sql = "INSERT INTO rok VALUES (2), (3, 'soon');"
    dump_landing(spark, write_raw_files(tmp_path, SWE=bad_sql), output=str(store))
    version = store.current()
    assert len(version.tables.keys() - {"set_aside_rows"}) == 13
    quarantined = version.read("set_aside_rows").filter("table_name = 'rok'")
    assert collect_sorted_tuples(quarantined, "country_code", "fate") == [
        ("SWE", "short"),
        ("SWE", "unreadable"),
    ]
    assert collect_sorted_tuples(version.read("swe_rok")) == [
        (2, 1, "1", 2071),
        (2, 2, "1", 2017),
    ]
    rates = version.read("deu_dm_lung_cancer_sdr")
    assert rates.columns == ["file_id", "row_no", "country", "sex", "year", "value"]
    assert collect_sorted_tuples(rates)[1] == (1, 4, "DEU", "Female", 2017, 25.5)
    assert version.read("swe_faktor_data").isEmpty()
