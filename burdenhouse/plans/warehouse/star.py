"""The tables of the star schema: four dimensions, and one fact table per pair.

Jobs process all facts together, unioned into one DataFrame with a `pair` column.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.functions.literals import create_literal_df
from burdenhouse.model import (
    AGE_GROUPS,
    COUNTRIES,
    MEASURE_TYPE,
    PAIRS,
    SEXES,
    YEAR_IDS,
)
from burdenhouse.operators.constraints import (
    dimension_member_checks,
    find_duplicate_keys,
    require_no_violations,
)
from burdenhouse.operators.staging import open_store
from burdenhouse.sinks.store import Draft, TableStore, Version
from burdenhouse.sources.tables import OTHER_FACTS, read_table

log = logging.getLogger(__name__)

DIMENSIONS = ("dim_country", "dim_sex", "dim_age_group", "dim_year")

# Each fact table renames `total_deaths` after its pair's disease.
FACT_COLUMNS = {
    "fact_id": "bigint",
    "country_id": "bigint",
    "sex_id": "int",
    "age_group_id": "int",
    "year_id": "int",
    "total_deaths": MEASURE_TYPE,
    "attributable_deaths": MEASURE_TYPE,
}
FILE_SORT_COLUMNS = ("year_id", "country_id")


def build_country_dimension(spark: SparkSession) -> DataFrame:
    """Build the country dimension for a warehouse with only the four national sources."""
    return create_literal_df(
        spark,
        COUNTRIES,
        country_id="bigint",
        country_code="string",
        country_name="string",
    )


def build_dimension_tables(
    countries: DataFrame, regions: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return the country, static and optional region dimensions, keyed by table name."""
    spark = countries.sparkSession
    return {
        **({} if regions is None else {"dim_region": regions}),
        "dim_country": countries,
        "dim_sex": create_literal_df(
            spark, SEXES, sex_id="int", sex_code="string", sex_name="string"
        ),
        "dim_age_group": create_literal_df(
            spark,
            AGE_GROUPS,
            age_group_id="int",
            age_group_code="string",
            age_group_name="string",
            age_from="int",
            age_to="int",
        ),
        "dim_year": create_literal_df(
            spark,
            zip(YEAR_IDS.values(), YEAR_IDS, strict=True),
            year_id="int",
            year="int",
        ),
    }


def union_dimension_members(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Union the members of the four dimensions into a common schema."""
    columns = {
        "dim_country": ("country_id", "country_code", "country_name", "NULL", "NULL"),
        "dim_sex": ("sex_id", "sex_code", "sex_name", "NULL", "NULL"),
        "dim_age_group": (
            "age_group_id",
            "age_group_code",
            "age_group_name",
            "age_from",
            "age_to",
        ),
        "dim_year": ("year_id", "CAST(year AS string)", "NULL", "NULL", "NULL"),
    }
    members = [
        dimensions[name].selectExpr(f"'{name}'", *columns[name]) for name in DIMENSIONS
    ]
    return reduce(DataFrame.union, members).toDF(
        "dimension", "member_id", "code", "name", "age_from", "age_to"
    )


def create_empty_facts(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the schema of the unioned facts."""
    columns = {"pair": "string", **FACT_COLUMNS}
    return create_literal_df(spark, [[None] * len(columns)], **columns).limit(0)


def split_fact_tables(facts: DataFrame) -> dict[str, DataFrame]:
    """Split the unioned facts into the four fact tables."""
    return {
        pair.fact_table: facts.filter(F.col("pair") == pair.name)
        .drop("pair")
        .withColumnRenamed("total_deaths", pair.deaths_column)
        for pair in PAIRS
    }


def replace_facts(
    draft: Draft,
    facts: DataFrame,
    extra_tables: dict[str, DataFrame],
    *,
    mark: str | None = None,
    in_file_order: bool = False,
) -> list[DataFrame]:
    """Overwrite all existing facts with the unioned facts, writing `extra_tables` concurrently.

    Each file is sorted by year and country, so filters on those columns skip most of its data.
    Returns the four fact tables as written; if `mark` is set, only the rows where that column
    is not null.
    """
    sorted_facts = (
        facts if in_file_order else facts.sortWithinPartitions(*FILE_SORT_COLUMNS)
    )
    draft.drop(OTHER_FACTS)
    written_tables = draft.replace_all(
        {**split_fact_tables(sorted_facts), **extra_tables}, mark
    )
    return [written_tables[pair.fact_table] for pair in PAIRS]


def append_facts(draft: Draft, facts: DataFrame) -> DataFrame:
    """Append the unioned facts to the four fact tables and return the union of the written rows."""
    written_tables = draft.append_all(
        split_fact_tables(facts.sortWithinPartitions(*FILE_SORT_COLUMNS))
    )
    appended_facts = [
        written_tables[pair.fact_table]
        .withColumnRenamed(pair.deaths_column, "total_deaths")
        .withColumn("pair", F.lit(pair.name))
        for pair in PAIRS
    ]
    return reduce(DataFrame.union, appended_facts)


def create_warehouse(store: TableStore, countries: DataFrame) -> Version:
    """Publish populated dimensions and empty fact tables, replacing any existing warehouse.

    IDs, codes and names must be non-null, and IDs and codes must be unique. Countries whose code
    or name is too long trigger a warning but are loaded as is; `migrate` quarantines such members.
    """
    violations = dimension_member_checks("country")
    if too_long_count := countries.filter(
        violations["code_too_long"] | violations["name_too_long"]
    ).count():
        log.warning(
            "%d countries have an overlong code or name, see dimension_check",
            too_long_count,
        )
    dimensions = build_dimension_tables(countries)
    members = union_dimension_members(dimensions)
    require_no_violations(
        {
            "member without id or code": members.filter(
                "member_id IS NULL OR code IS NULL"
            ),
            "country without name": countries.filter(violations["name_null"]),
            "repeated code": find_duplicate_keys(members, ["dimension", "code"]),
            "repeated id": find_duplicate_keys(members, ["dimension", "member_id"]),
        }
    )
    with store.publishing(keep_tables=False) as draft:
        draft.replace_all(
            {**dimensions, **split_fact_tables(create_empty_facts(store.spark))}
        )
    return draft


@query
def warehouse_init(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Create the star schema from scratch and return its dimension members as written."""
    countries = read_table(spark, data_dir, "dim_country")
    warehouse = create_warehouse(open_store(spark, output, "warehouse"), countries)
    return union_dimension_members({name: warehouse.read(name) for name in DIMENSIONS})
