import re
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from burdenhouse.errors import SchemaMismatchError
from burdenhouse.plans.feed.batches import LEDGER_TABLE, RECORDS_TABLE, batch_commit
from burdenhouse.plans.feed.load import fact_load
from burdenhouse.plans.feed.records import (
    REJECTS_TABLE,
    current_records,
    read_resolved_feed,
)
from burdenhouse.plans.feed.upsert import (
    fact_upsert,
    upsert_records,
    warehouse_incremental_load,
)
from burdenhouse.plans.reports.countries import warehouse_verify
from burdenhouse.sources.tables import read_table, read_all_facts
from tests.support import (
    add_parquet_file,
    assert_matches_definition,
    get_executed_plan,
    collect_dicts,
    settings,
    collect_sorted_tuples,
    write_tables,
)


def make_record(record_id, day=1, **overrides):
    return {
        "record_id": record_id,
        "batch_id": 1,
        "issued_at": datetime(2024, 1, day),
        "received_at": datetime(2024, 1, day),
        "pair": "smoking_lung_cancer",
        "country_code": "USA",
        "region_id": 1,
        "sex_code": "M",
        "age_group_code": "ALL",
        "year": "2017",
        "total_deaths": 1.005,
        "attributable_deaths": None,
        **overrides,
    }


def write_feed(directory, *records):
    return write_tables(
        directory,
        burden_records=records,
        dim_country=[
            dict(country_id=4, country_code="USA", country_name="United States")
        ],
        dim_region=[dict(region_id=1)],
    )


def test_load_keeps_latest_valid_record_and_full_rejected_rows(spark, tmp_path, store):
    invalid = make_record(
        9, day=9, country_code="usa", year="2017.0", total_deaths=1e13
    )
    input_dir = write_feed(
        tmp_path,
        make_record(1, day=5),
        make_record(2, day=5),
        make_record(3),
        invalid,
        invalid,
    )
    for _ in range(2):
        fact_load(spark, input_dir, output=str(store))
    facts = store.current().read("fact_smoking_lung_cancer")
    loaded = collect_sorted_tuples(facts, "fact_id", "record_id", "lung_cancer_deaths")
    assert loaded == [(1, 2, Decimal("1.01"))]
    rejects = collect_dicts(store.current().read(REJECTS_TABLE))
    assert rejects == [{**invalid, "reasons": ["country", "year", "measure"]}]
    assert warehouse_verify(spark, str(store)).collect() == [
        ("United States", 2017, 1, 0, 0, 0)
    ]


def test_record_version_order_ignores_session_dst_transition(spark, tmp_path):
    timestamps = [
        datetime(2024, 3, 10, *time) for time in ((3, 0, 0, 1), (3, 0), (2, 30))
    ]
    records = [
        make_record(record_id, issued_at=ts)
        for record_id, ts in zip((1, 2**63 - 1, 9), timestamps)
    ]
    input_dir = write_feed(tmp_path, *records)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert collect_sorted_tuples(
            current_records(read_resolved_feed(spark, input_dir)), "record_id"
        ) == [(1,)]


def test_feed_schema_mismatch_raises(spark, small_dir, tmp_path):
    mismatched = read_table(spark, small_dir, "burden_records").drop("sex_code", "year")
    mismatched.selectExpr("*", "2017 AS year").write.parquet(
        f"{tmp_path}/burden_records.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="sex_code is missing.*year is int"):
        fact_load(spark, str(tmp_path))


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path, store):
    input_dir = write_feed(
        tmp_path,
        make_record(1),
        make_record(1),
        make_record(2, sex_code="F"),
        make_record(3, sex_code="?", total_deaths=1e13),
        make_record(4, batch_id=2),
        make_record(5, batch_id=2, year=" 2017 "),
        make_record(6, batch_id=3),
        make_record(7, batch_id=3, year="2018", total_deaths=1e13),
    )
    batch_results = batch_commit(spark, input_dir, output=str(store))
    assert collect_sorted_tuples(batch_results) == [
        (1, 3, 1, 0, 0, "committed", 2),
        (2, 2, 0, 0, 1, "rolled_back", 0),
        (3, 2, 0, 1, 0, "rolled_back", 0),
    ]
    add_parquet_file(input_dir, "burden_records", [make_record(8, batch_id=4)])
    assert batch_commit(spark, input_dir, output=str(store)).count() == 4
    written = collect_sorted_tuples(
        store.current().read(RECORDS_TABLE), "batch_id", "record_id"
    )
    assert written == [(1, 1), (1, 2), (4, 8)]
    assert collect_sorted_tuples(
        store.current().read(LEDGER_TABLE), "batch_id", "inserted"
    ) == [(1, 2), (4, 1)]


def test_committed_batch_is_revalidated_when_late_records_arrive(
    spark, tmp_path, store
):
    input_dir = write_feed(tmp_path, make_record(9, batch_id=2))
    arrivals = [
        (make_record(1), "committed", [1]),
        (make_record(2, sex_code="F"), "committed", [1, 2]),
        (make_record(3), "rolled_back", []),
    ]
    for record, status, expected_ids in arrivals:
        add_parquet_file(input_dir, "burden_records", [record])
        batch_results = batch_commit(spark, input_dir, output=str(store))
        assert collect_sorted_tuples(batch_results, "batch_id", "status", "inserted")[
            0
        ] == (1, status, len(expected_ids))
        written = collect_sorted_tuples(
            store.current().read(RECORDS_TABLE), "record_id"
        )
        assert [record_id for (record_id,) in written] == [*expected_ids, 9]


def test_upsert_is_idempotent(spark, odd_dir, store):
    first_run = fact_upsert(spark, odd_dir, output=str(store))
    assert {"inserted", "updated"} < {row.action for row in first_run.collect()}
    second_run = fact_upsert(spark, odd_dir, output=str(store))
    assert collect_sorted_tuples(second_run.drop("action")) == collect_sorted_tuples(
        first_run.drop("action")
    )
    assert {row.action for row in second_run.collect()} == {"unchanged"}
    assert not store.current().read(REJECTS_TABLE).isEmpty()


def lung_cancer_facts(store):
    facts = store.current().read("fact_smoking_lung_cancer")
    return collect_sorted_tuples(facts, "fact_id", "sex_id", "lung_cancer_deaths")


def test_successive_upserts_accumulate_in_fact_tables(spark, tmp_path, store):
    first_dir = write_feed(tmp_path / "first", make_record(1, day=5, total_deaths=10.0))
    second_dir = write_feed(
        tmp_path / "second", make_record(2, day=4), make_record(3, sex_code="F")
    )
    for input_dir in (first_dir, second_dir):
        fact_upsert(spark, input_dir, output=str(store))
    assert lung_cancer_facts(store) == [(1, 1, 10), (2, 2, Decimal("1.01"))]
    assert warehouse_verify(spark, str(store)).collect() == [
        ("United States", 2017, 11, 0, 0, 0)
    ]


def test_upsert_never_broadcasts_incoming_records(spark, tmp_path, store, monkeypatch):
    input_dir = write_feed(tmp_path, make_record(1))
    fact_upsert(spark, input_dir, output=str(store))
    add_parquet_file(
        input_dir,
        "burden_records",
        [make_record(2, total_deaths=7.0), make_record(3, sex_code="F")],
    )
    df_class, joins = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_joins(df):
        joins.extend(re.findall(r"(\w+Join) \[(.*?)\]", get_executed_plan(df)))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_joins))
    upsert_records(read_table(spark, input_dir, "burden_records"), store, "2024-01")
    cell_join_strategies = {
        strategy for strategy, join_keys in joins if "year_id" in join_keys
    }
    record_join_strategies = {
        strategy for strategy, join_keys in joins if "record_id" in join_keys
    }
    assert cell_join_strategies == record_join_strategies == {"ShuffledHashJoin"}
    assert lung_cancer_facts(store) == [(1, 1, 7), (2, 2, Decimal("1.01"))]


def make_fact(fact_id, **overrides):
    cell_key = dict(country_id=4, region_id=1, sex_id=1, age_group_id=5, year_id=5)
    return {"fact_id": fact_id, "pair": "smoking_lung_cancer", **cell_key, **overrides}


def test_incremental_load_reads_feed_once_and_joins_facts_once_per_run(
    spark, tmp_path, store, monkeypatch
):
    february_record = make_record(2, received_at=datetime(2024, 2, 1), sex_code="F")
    input_dir = write_feed(tmp_path, make_record(1), february_record)
    add_parquet_file(input_dir, "fact_burden", [make_fact(1), make_fact(2, year_id=6)])
    df_class, input_files = type(spark.range(0)), []

    def capture_input_files(action):
        def wrapper(df):
            input_files.extend(df.inputFiles())
            return action(df)

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(
            df_class, "write", property(capture_input_files(df_class.write.fget))
        )
        patch.setattr(df_class, "collect", capture_input_files(df_class.collect))
        warehouse_incremental_load(spark, input_dir, output=str(store))
    assert set(
        map(
            input_files.count,
            read_table(spark, input_dir, "burden_records").inputFiles(),
        )
    ) == {1}
    # Three reads: one for their own run's log, then the next run's hot-key count and join.
    first_facts = store.version(1).read("fact_smoking_lung_cancer")
    assert set(map(input_files.count, first_facts.inputFiles())) == {3}


def test_incremental_load_preserves_irregular_facts_and_updates_duplicates(
    spark, tmp_path, store, as_if_large
):
    february = datetime(2024, 2, 1)
    input_dir = write_feed(
        tmp_path,
        *[make_record(1, day=9)] * 2,
        make_record(2, received_at=february, total_deaths=99.0),
        make_record(3, received_at=february, pair="alcohol_cirrhosis"),
        make_record(4, received_at=february, sex_code="F", total_deaths=None),
        make_record(5, received_at=datetime(2024, 3, 1), region_id=None),
    )
    add_parquet_file(
        input_dir,
        "fact_burden",
        [make_fact(-7), make_fact(-7), make_fact(None), make_fact(-5, sex_id=None)],
    )
    warehouse_incremental_load(spark, input_dir, output=str(store))
    deaths = Decimal("1.01")
    assert collect_sorted_tuples(
        read_all_facts(store.current()), "fact_id", "record_id", "total_deaths"
    ) == [
        *[(-7, 1, deaths)] * 2,
        (-5, None, None),
        (-4, 3, deaths),
        (-3, 4, None),
        (None, 1, deaths),
    ]
    runs = store.current().read("load_runs").filter("pair = 'smoking_lung_cancer'")
    assert collect_sorted_tuples(runs.drop("pair")) == [
        ("2024-01", 4, 0, 3, 3 * deaths, 0),
        ("2024-02", 5, 1, 0, 3 * deaths, 0),
        ("2024-03", 5, 0, 0, 3 * deaths, 0),
        ("initial", 4, 4, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("pair", "kept"), [("unlisted", [(8, "unchanged")]), (None, [])]
)
def test_new_fact_ids_exceed_ids_of_facts_with_unknown_or_null_pair(
    spark, tmp_path, pair, kept
):
    input_dir = write_feed(tmp_path, make_record(1, sex_code="F"))
    add_parquet_file(input_dir, "fact_burden", [make_fact(1), make_fact(8, pair=pair)])
    merged = collect_sorted_tuples(fact_upsert(spark, input_dir), "fact_id", "action")
    assert merged == [(1, "unchanged"), *kept, (9, "inserted")]


def test_upserted_files_are_sorted_by_year_and_country(spark, small_dir, store):
    merged = fact_upsert(spark, small_dir, output=str(store))
    assert assert_matches_definition(merged, "fact_upsert", small_dir) > 0
    for file in store.current().read("fact_smoking_lung_cancer").inputFiles():
        rows = pq.read_table(file, columns=["year_id", "country_id"]).to_pylist()
        sort_keys = [
            [(value is not None, value) for value in row.values()] for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_replaying_earlier_run_does_not_duplicate_or_revert_data(
    spark, tmp_path, store
):
    february = datetime(2024, 2, 1)
    input_dir = write_feed(
        tmp_path,
        make_record(1, day=2),
        make_record(2, sex_code="?"),
        make_record(3, day=9, received_at=february, total_deaths=7.0),
        make_record(4, day=1, received_at=february, total_deaths=99.0),
    )
    runs = warehouse_incremental_load(spark, input_dir, output=str(store))
    assert collect_sorted_tuples(
        runs.filter("pair = 'smoking_lung_cancer'").drop("pair")
    ) == [
        ("2024-01", 1, 1, 0, Decimal("1.01"), 0),
        ("2024-02", 1, 0, 1, 7, 0),
        ("initial", 0, 0, 0, 0, 0),
    ]
    january_records = read_table(spark, input_dir, "burden_records").filter(
        "record_id < 3"
    )
    version = upsert_records(january_records, store, "2024-01")
    assert lung_cancer_facts(store) == [(1, 1, 7)]
    assert collect_sorted_tuples(version.read(REJECTS_TABLE), "record_id") == [(2,)]
    assert collect_sorted_tuples(version.read("load_runs")) == collect_sorted_tuples(
        runs
    )
