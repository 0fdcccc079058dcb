"""Temporary views over the star schema for ad hoc SQL queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from burdenhouse.catalog import query
from burdenhouse.plans.warehouse.star import build_dimension_tables, split_fact_tables
from burdenhouse.sinks.store import Version
from burdenhouse.sources.tables import read_tables

# Default query: deaths aggregated by risk and by every dimension of the star schema.
DEATHS_BY_DIMENSION_SQL = """
WITH facts (risk, country_id, sex_id, age_group_id, year_id, total, attributable) AS (
    SELECT 'smoking', country_id, sex_id, age_group_id, year_id,
           lung_cancer_deaths, attributable_deaths
    FROM fact_smoking_lung_cancer
    UNION ALL
    SELECT 'bmi', country_id, sex_id, age_group_id, year_id, cvd_deaths, attributable_deaths
    FROM fact_bmi_cardiovascular
    UNION ALL
    SELECT 'pollution', country_id, sex_id, age_group_id, year_id,
           respiratory_deaths, attributable_deaths
    FROM fact_pollution_respiratory
    UNION ALL
    SELECT 'alcohol', country_id, sex_id, age_group_id, year_id,
           cirrhosis_deaths, attributable_deaths
    FROM fact_alcohol_cirrhosis
),
sums AS (
    SELECT risk, country_id, sex_id, age_group_id, year_id,
           sum(total) AS total_deaths, sum(attributable) AS attributable_deaths
    FROM facts
    GROUP BY ALL
)
SELECT risk, country_code, sex_name, age_group_name, year, total_deaths, attributable_deaths
FROM sums
JOIN dim_country USING (country_id)
JOIN dim_sex USING (sex_id)
JOIN dim_age_group USING (age_group_id)
JOIN dim_year USING (year_id)
"""


def register_views(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def query_published(version: Version, statement: str) -> DataFrame:
    """Register the tables of a published version as views and run a SQL statement on them."""
    register_views({name: version.read(name) for name in version.tables})
    return version.store.spark.sql(statement)


@query
def warehouse_adhoc_sql(
    spark: SparkSession, data_dir: str, *, statement: str = DEATHS_BY_DIMENSION_SQL
) -> DataFrame:
    """Run ad hoc SQL on the dimensions and the four fact tables, registered by table name."""
    facts, countries, regions = read_tables(
        spark, data_dir, "fact_burden", "dim_country", "dim_region"
    )
    register_views(
        {**build_dimension_tables(countries, regions), **split_fact_tables(facts)}
    )
    return spark.sql(statement)
