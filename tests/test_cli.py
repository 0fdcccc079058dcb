import pytest

from burdenhouse.catalog import get_all_queries
from burdenhouse.cli import main
from burdenhouse.sources.tables import read_checked_table
from tests.raw_examples import DUMPS, EXPORTS
from tests.support import add_parquet_file, collect_sorted_tuples
from tests.test_feed import make_record, write_feed


@pytest.fixture
def source_options(tmp_path):
    options = []
    for source, text in {**DUMPS, **EXPORTS}.items():
        (tmp_path / source).write_text(text)
        flag = f"--{source.lower()}" if source in DUMPS else f"--che-{source}"
        options += [flag, str(tmp_path / source)]
    return options


def test_refresh_from_raw_files_then_query_with_sql(
    spark, tmp_path, source_options, capsys
):
    warehouse = str(tmp_path / "warehouse")
    assert main(["refresh", warehouse, *source_options]) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|Germany|2017|21165|16932|" in output and "|TOTAL|7|" in output

    assert main(["sql", warehouse, "SELECT max(country_name) FROM dim_country"]) == 0
    assert "United States" in capsys.readouterr().out


def test_reports_run_on_refreshed_warehouse(spark, tmp_path, source_options, capsys):
    warehouse = str(tmp_path / "warehouse")

    def run_cli(*args):
        assert main(args) == 0
        return capsys.readouterr().out.replace(" ", "")

    run_cli("refresh", warehouse, *source_options)
    assert "|Germany|2017|21165|0|0|0|" in run_cli("run", "warehouse_verify", warehouse)
    assert "|SWE|NULL|5|3742.00|2806.50|" in run_cli(
        "run", "lung_cancer_female_detail", warehouse
    )
    filters = ("--pair", "bmi_cardiovascular", "--country", "CHE")
    assert "|2017|42|" in run_cli("run", "usa_lung_cancer_trend", warehouse, *filters)
    assert "DEU" not in run_cli(
        "run", "lung_cancer_per_million", warehouse, "--year", "2018"
    )
    statement = ("--statement", "SELECT sum(cvd_deaths) FROM fact_bmi_cardiovascular")
    assert "|162.00|" in run_cli("run", "warehouse_adhoc_sql", warehouse, *statement)
    analysis = run_cli("analyse", warehouse, "--country", "DEU", "--year", "2017")
    assert "|DEU|2017|21165.00|16932.00|0.00|21165.00|80.0|255|2|" in analysis
    assert "SWE" not in analysis


def test_merges_batch_into_loaded_warehouse(spark, tmp_path, store, capsys):
    first = write_feed(tmp_path / "first", make_record(1, day=5))
    later = write_feed(
        tmp_path / "later",
        make_record(2, total_deaths=9.0),
        make_record(3, sex_code="F"),
    )
    assert main(["run", "fact_load", first, "--output", str(store)]) == 0
    assert main(["merge", str(store), later, "--run", "late"]) == 0
    assert "|late|smoking_lung_cancer|2|1|0|2.02|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_write_job_requires_output_option(spark, small_dir, caplog):
    assert main(["run", "warehouse_load", small_dir]) == 1
    assert "--output" in caplog.text


def test_pack_preserves_file_contents(spark, tmp_path, source_options):
    data_dir = str(tmp_path / "tables")
    assert main(["pack", data_dir, *source_options]) == 0
    dumps = collect_sorted_tuples(
        read_checked_table(spark, data_dir, "dump_files"), "country_code", "content"
    )
    assert {code: content.decode() for code, content in dumps} == DUMPS
    exports = collect_sorted_tuples(
        read_checked_table(spark, data_dir, "csv_files"), "export_kind", "content"
    )
    assert dict(exports) == EXPORTS


def test_sql_reads_streamed_table_with_changes_merged(spark, tmp_path, store):
    header, line = EXPORTS["total"].splitlines()[:2]
    content = f"location_name,{header}\nBern,{line}"
    for file_id in range(2):
        file = dict(file_id=file_id, export_kind="total", content=content)
        add_parquet_file(tmp_path, "csv_files", [file])
        assert (
            main(["run", "stream_csv_ingest", str(tmp_path), "--output", str(store)])
            == 0
        )
    statement = "SELECT total_deaths FROM location_deaths"
    assert main(["sql", str(store), statement, "--save", f"{tmp_path}/answer"]) == 0
    assert spark.read.parquet(f"{tmp_path}/answer").collect() == [(60,)]


def test_failure_returns_nonzero_exit_code(spark, tmp_path, empty_dir, caplog):
    assert main(["refresh", str(tmp_path), "--packed", empty_dir]) == 1
    assert "MissingSource" in caplog.text
    assert main(["run", "fact_row_counts", empty_dir, "--strict"]) == 1


def test_saves_named_query_result(spark, small_dir, tmp_path):
    assert (
        main(["run", "fact_row_counts", small_dir, "--save", f"{tmp_path}/counts"]) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 5


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)
