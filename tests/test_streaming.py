"""Streaming results match batch results regardless of micro-batch boundaries or failure points."""

import pytest
from pyspark.errors import StreamingQueryException

from burdenhouse.catalog import get_all_queries
from burdenhouse.errors import StoreError
from burdenhouse.plans.feed.records import REJECTS_TABLE
from burdenhouse.sinks.locations import Location
from burdenhouse.sources.tables import SCHEMAS, read_tables, stream_table
from burdenhouse.streaming.attribution import MATCHES, start_attribution_match
from burdenhouse.streaming.feed import FACTS, country_report, start_fact_upsert
from burdenhouse.streaming.tables import UpsertTable
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_matches_definition,
    collect_sorted_tuples,
    write_tables,
)

STREAMED_TABLES = {
    "stream_dump_ingest": ["dump_files"],
    "stream_csv_ingest": ["csv_files"],
    "stream_fact_upsert": ["burden_records"],
    "stream_load_monitor": ["burden_records"],
    "stream_attribution_match": ["usa_fact_disease_risk", "usa_fact_disease"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_recovers_from_failures_before_and_after_publish(
    spark, tmp_path, store, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=3)
    data_dir = str(tmp_path / "data")
    streamed_tables = STREAMED_TABLES[name]
    for table, rows in tables.items():
        add_parquet_file(
            data_dir, table, rows[::3] if table in streamed_tables else rows
        )
    original_create_text = Location.create_text

    def run_query():
        return get_all_queries()[name](spark, data_dir, output=str(store))

    def fail_before_publish(*_):
        raise OSError("stopped")

    def fail_after_publish(*args):
        original_create_text(*args)
        raise OSError("stopped")

    assert_matches_definition(run_query(), name, data_dir)
    for batch_index, failing_create_text in enumerate(
        [fail_after_publish, fail_before_publish], start=1
    ):
        for table in streamed_tables:
            add_parquet_file(data_dir, table, tables[table][batch_index::3])
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Location, "create_text", failing_create_text)
                run_query()
            assert assert_matches_definition(run_query(), name, data_dir) > 0
    published_version = store.current().number
    assert_matches_definition(run_query(), name, data_dir)
    assert store.current().number == published_version == 1 + 2 * len(streamed_tables)


def estimate(cause_id, value, **overrides):
    defaults = dict(
        id=1, measure_id=1, metric_id=1, location_id=7, year=2017, sex_id=1, age_id=8
    )
    return {**defaults, "cause_id": cause_id, "value": value, **overrides}


def append_and_match_estimates(spark, data_dir, store, total_rows, attributable_rows):
    """Append estimates to both streams, process all available input and return the state row count."""
    tables = {
        "usa_fact_disease": total_rows,
        "usa_fact_disease_risk": attributable_rows,
    }
    for table, rows in tables.items():
        add_parquet_file(data_dir, table, rows)
    query = start_attribution_match(
        *(stream_table(spark, data_dir, name) for name in tables), store
    )
    query.awaitTermination()
    return query.lastProgress.stateOperators[0].numRowsTotal


def test_causes_share_state_row_and_only_updated_causes_are_rewritten(
    spark, tmp_path, store
):
    data_dir = str(tmp_path / "data")
    cause_ids = (426, 493, 521)
    total_rows = [
        estimate(cause_id, 8.0, year=year)
        for cause_id in cause_ids
        for year in (2017, 2018)
    ]
    attributable_rows = [estimate(cause_id, 2.0, risk_id=99) for cause_id in cause_ids]
    assert (
        append_and_match_estimates(
            spark, data_dir, store, total_rows, attributable_rows
        )
        == 2
    )
    assert (
        append_and_match_estimates(spark, data_dir, store, [estimate(493, 8.0)], [])
        == 2
    )
    changes_df = store.current().read(MATCHES.changes).filter("as_of_version = 2")
    assert collect_sorted_tuples(changes_df, "cause_id", "fraction") == [(493, 0.125)]
    matches_df = MATCHES.read(store.current())
    assert collect_sorted_tuples(matches_df, "cause_id", "fraction") == [
        (426, 0.25),
        (493, 0.125),
        (521, 0.25),
    ]


def test_matching_includes_duplicates_and_null_values_but_skips_null_keys(
    spark, tmp_path, store
):
    data_dir = str(tmp_path / "data")
    assert append_and_match_estimates(spark, data_dir, store, [], []) == 0
    null_key_rows = [
        estimate(None, 5.0, risk_id=0),
        estimate(0, 5.0, risk_id=0, location_id=None),
    ]
    attributable_rows = [estimate(0, value, risk_id=0) for value in (1.0, 1.0, None)]
    edge_case_rows = [
        estimate(0, 5.0),
        estimate(0, 5.0, risk_id=0, age_id=9),
        estimate(1, 3.0, risk_id=-1),
    ]
    append_and_match_estimates(
        spark,
        data_dir,
        store,
        null_key_rows,
        attributable_rows + edge_case_rows + null_key_rows,
    )
    assert MATCHES.read(store.current()).isEmpty()
    append_and_match_estimates(
        spark,
        data_dir,
        store,
        [estimate(0, 4.0), estimate(0, 4.0), estimate(1, None)],
        [],
    )
    assert collect_sorted_tuples(MATCHES.read(store.current())) == [
        (7, 0, 0, 2017, 1, 8.0, 2.0, 0.25),
        (7, 1, -1, 2017, 1, 0.0, 3.0, None),
    ]


def test_long_running_query_compacts_parts(spark, tmp_path, store):
    tables = generate_edge_case_tables(seed=4)
    data_dir = str(tmp_path / "data")
    records = tables.pop("burden_records")
    write_tables(data_dir, **tables)
    for batch_index in range(8):
        add_parquet_file(data_dir, "burden_records", records[batch_index::8])
    countries_df, regions_df = read_tables(spark, data_dir, "dim_country", "dim_region")
    reader = spark.readStream.schema(SCHEMAS["burden_records"]).option(
        "maxFilesPerTrigger", 1
    )
    stream_df = reader.parquet(f"{data_dir}/burden_records.parquet")
    query = start_fact_upsert(
        stream_df, countries_df, regions_df, store, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    version = store.current()
    assert (version.number, len(version.parts(FACTS.changes))) == (9, 2)
    assert_matches_definition(
        country_report(version, countries_df), "stream_fact_upsert", data_dir
    )
    rejects_df = version.read(REJECTS_TABLE).select("record_id", "batch_id", "reasons")
    assert_matches_definition(rejects_df, "record_rejects", data_dir)


def test_redelivered_rejects_are_written_once(spark, tmp_path, store):
    tables = generate_edge_case_tables(seed=5)
    data_dir = write_tables(tmp_path / "data", **tables)
    for _ in range(2):
        get_all_queries()["stream_fact_upsert"](spark, data_dir, output=str(store))
        add_parquet_file(data_dir, "burden_records", tables["burden_records"])
    written_df = spark.read.parquet(f"{store}/data/*/{REJECTS_TABLE}-*")
    rejects_df = written_df.select("record_id", "batch_id", "reasons")
    assert assert_matches_definition(rejects_df, "record_rejects", data_dir) > 0


def test_upsert_table_compaction_limits_part_count(spark, store):
    table = UpsertTable("latest", ["key"])
    expected = {}
    for batch_index in range(18):
        key = batch_index % 5
        value = None if batch_index % 4 == 1 else batch_index
        expected[key] = value
        with store.publishing() as draft:
            table.add(
                draft, spark.sql("SELECT int(?) AS key, int(?) AS value", [key, value])
            )
    assert len(store.current().parts(table.changes)) == 4
    assert collect_sorted_tuples(table.read(store.current())) == sorted(
        expected.items()
    )


def test_stream_rejects_existing_tables_without_checkpoint(spark, small_dir, store):
    with store.publishing() as draft:
        draft.replace("facts", spark.range(1))
    with pytest.raises(StoreError, match="no checkpoint"):
        get_all_queries()["stream_fact_upsert"](spark, small_dir, output=str(store))
