"""Schemas and readers for the input tables, each stored at `<data_dir>/<name>.parquet`.

`data_dir` may also be a published warehouse, whose facts and dimensions are read by the same names.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burdenhouse.errors import SchemaMismatchError
from burdenhouse.model import PAIRS
from burdenhouse.sinks.store import TableStore, Version

SCHEMAS = {
    "dump_files": "file_id bigint, country_code string, path string, content binary",
    "csv_files": "file_id bigint, export_kind string, path string, content string",
    "usa_fact_disease": (
        "id bigint, measure_id int, sex_id int, age_id int, cause_id int, metric_id int, "
        "year int, value double, upper double, lower double, unit string, location_id bigint"
    ),
    "usa_fact_disease_risk": (
        "id bigint, measure_id int, sex_id int, age_id int, cause_id int, risk_id int, "
        "metric_id int, year int, value double, upper double, lower double, unit string, "
        "location_id bigint"
    ),
    "deu_indicators": (
        "row_no bigint, source_table string, country string, sex string, age_group string, "
        "year int, value double"
    ),
    "swe_disease_data": (
        "id bigint, year_id bigint, disease_id int, region_id bigint, gender_id int, "
        "total_cases double, death_cases double"
    ),
    "swe_faktor_data": (
        "country_region bigint, year_id bigint, gender_id int, faktor_id int, "
        "hfa_code string, name string, value_pct double"
    ),
    "swe_rok": "row_no bigint, year_id bigint, year int",
    "dim_country": "country_id bigint, country_code string, country_name string",
    "dim_region": (
        "region_id bigint, country_id bigint, parent_region_id bigint, region_code string, "
        "region_name string, population bigint"
    ),
    "fact_burden": (
        "fact_id bigint, pair string, country_id bigint, region_id bigint, sex_id int, "
        "age_group_id int, year_id int, total_deaths decimal(15,2), "
        "attributable_deaths decimal(15,2)"
    ),
    "burden_records": (
        "record_id bigint, batch_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz, "
        "pair string, country_code string, region_id bigint, sex_code string, "
        "age_group_code string, year string, total_deaths double, attributable_deaths double"
    ),
}

# Warehouse table for facts that were imported without validation and match no known pair.
OTHER_FACTS = "other_facts"

_WAREHOUSE_TABLES = {"fact_burden", "dim_country", "dim_region"}
_FILE_TABLES = {"dump_files", "csv_files"}

# Approximate input size per core for each streaming micro-batch.
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[0]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables from a directory. Warehouse tables are all read from the current version."""
    if _WAREHOUSE_TABLES.issuperset(names):
        version = TableStore(spark, data_dir).current()
        if version.number:
            return [_read_published_table(version, name) for name in names]
    return [_scan(spark, data_dir, name) for name in names]


def read_all_facts(warehouse: Version) -> DataFrame:
    """Union the fact tables into one DataFrame; a filter on `pair` prunes the other tables."""
    fact_dfs = [
        warehouse.read(pair.fact_table)
        .withColumnRenamed(pair.deaths_column, "total_deaths")
        .select(F.lit(pair.name).alias("pair"), "*")
        for pair in PAIRS
    ]
    other_fact_dfs = [warehouse.read(OTHER_FACTS)] if OTHER_FACTS in warehouse else []
    return reduce(DataFrame.unionByName, fact_dfs + other_fact_dfs)


def _read_published_table(warehouse: Version, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema. A national warehouse has no regions."""
    empty_df = warehouse.store.spark.createDataFrame([], SCHEMAS[name]).limit(0)
    if name == "dim_region" and name not in warehouse:
        return empty_df
    df = read_all_facts(warehouse) if name == "fact_burden" else warehouse.read(name)
    return empty_df.unionByName(df, allowMissingColumns=True).select(*empty_df.columns)


def _scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader_session = _get_reader_session(spark, name)
    df = reader_session.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    if reader_session is spark:
        return df
    # Rebind to the caller's session: a union inherits the session of its left input, which
    # Catalyst then prunes as an empty relation.
    empty_df = (
        spark.range(0).selectExpr(*(f"NULL AS {name}" for name in df.columns)).limit(0)
    )
    return empty_df.union(df)


def _get_reader_session(spark: SparkSession, name: str) -> SparkSession:
    """Return `spark`, or a clone with a Parquet batch size of 1 for tables of whole files.

    Spark's default batch of 4,096 such rows would not fit in task memory. A scan always uses the
    config of the session that created it, so the caller's other scans are unaffected.
    """
    if name not in _FILE_TABLES:
        return spark
    reader_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    reader_session.conf.set("spark.sql.parquet.columnarReaderBatchSize", 1)
    return reader_session


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its inferred schema and raise if a declared column is missing or mistyped.

    Reading with the declared schema would silently fill a missing column with nulls.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    actual_types = dict(df.dtypes)
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, "
        f"not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return df.select(*expected_schema.names)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a file stream with a bounded micro-batch size."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # The braces make the path a glob, which can match a single file as well as a directory.
    return (
        _get_reader_session(spark, name)
        .readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )
