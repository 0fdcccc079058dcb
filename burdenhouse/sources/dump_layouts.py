"""Layouts of the source tables in the national dumps, and parsing into named, typed fields."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse.codebooks import (
    DEU_EXPOSURE_TABLES,
    DEU_POPULATION_TABLE,
    DEU_RATE_TABLES,
)
from burdenhouse.functions.literals import lookup_code, sql_literal
from burdenhouse.functions.text import read_integer, read_number
from burdenhouse.operators.staging import evaluate_once
from burdenhouse.sources.dumps import field_at, field_count, split_fields


@dataclass(frozen=True)
class TableLayout:
    """The positional schema of a dumped table: required fields followed by optional ones."""

    country_code: str
    table_name: str
    required: tuple[str, ...]
    measure: str | None
    optional: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        return self.required + self.optional

    def position(self, field: str | None) -> int | None:
        return self.fields.index(field) if field in self.fields else None


USA_TOTALS = TableLayout(
    "USA",
    "fact_disease",
    ("id", "measure_id", "sex_id", "age_id", "cause_id", "metric_id", "year", "value"),
    measure="value",
    optional=("upper", "lower", "unit"),
)
USA_ATTRIBUTABLE = TableLayout(
    "USA",
    "fact_disease_risk",
    (
        "id",
        "measure_id",
        "sex_id",
        "age_id",
        "cause_id",
        "risk_id",
        "metric_id",
        "year",
        "value",
    ),
    measure="value",
    optional=("upper", "lower", "unit"),
)
DEU_BY_AGE = tuple(
    TableLayout(
        "DEU", table, ("country", "sex", "age_group", "year", "value"), measure="value"
    )
    for table in (DEU_POPULATION_TABLE, *DEU_EXPOSURE_TABLES.values())
)
DEU_RATES = tuple(
    TableLayout("DEU", table, ("country", "sex", "year", "value"), measure="value")
    for table in DEU_RATE_TABLES.values()
)
SWE_REGISTRY = TableLayout(
    "SWE",
    "disease_data",
    (
        "id",
        "year_id",
        "disease_id",
        "region_id",
        "gender_id",
        "total_cases",
        "death_cases",
    ),
    measure="death_cases",
)
SWE_EXPOSURES = TableLayout(
    "SWE",
    "faktor_data",
    (
        "country_region",
        "year_id",
        "gender_id",
        "faktor_id",
        "hfa_code",
        "name",
        "value_pct",
    ),
    measure="value_pct",
)
SWE_YEARS = TableLayout("SWE", "rok", ("year_id", "year"), measure=None)

LAYOUTS = (
    USA_TOTALS,
    USA_ATTRIBUTABLE,
    *DEU_BY_AGE,
    *DEU_RATES,
    SWE_REGISTRY,
    SWE_EXPOSURES,
    SWE_YEARS,
)
DUMP_COUNTRIES = ("USA", "DEU", "SWE")

# Countries whose dumps encode a zero measure as an empty field.
_EMPTY_MEANS_ZERO = ("USA", "SWE")


def _layout_property_sql(get_property: Callable[[TableLayout], object]) -> str:
    """Build a SQL expression that looks up a property of each row's layout."""
    return f"get({sql_literal(map(get_property, LAYOUTS))}, layout)"


def _field(name: str) -> Column:
    return field_at(_layout_property_sql(lambda layout: layout.position(name)))


def source_rows(df: DataFrame, needed: int | None = None) -> DataFrame:
    """Filter to rows whose table and country match a known layout, and split them into fields.

    The year and the measure are returned both as text (`year_text`, `measure_text`; null if the
    table has none) and typed (`year`, `measure`; also null if unparseable). `is_short` flags rows
    missing a required field. Fields after the first `needed` may be omitted.
    """
    layout_index = lookup_code(
        "table_name", {layout.table_name: index for index, layout in enumerate(LAYOUTS)}
    )
    matched_df = df.withColumn("layout", layout_index).filter(
        f"country_code = {_layout_property_sql(lambda layout: layout.country_code)}"
    )
    derived_columns = {
        "is_short": field_count()
        < F.expr(_layout_property_sql(lambda layout: len(layout.required))),
        "year_text": _field("year"),
        "measure_text": field_at(
            _layout_property_sql(lambda layout: layout.position(layout.measure))
        ),
    }
    measure = F.col("measure_text")
    is_empty_zero = (measure == "") & F.col("country_code").isin(*_EMPTY_MEANS_ZERO)
    typed_columns = evaluate_once(
        year=read_integer(F.col("year_text")),
        measure=F.when((measure == "NULL") | is_empty_zero, 0.0).otherwise(
            read_number(measure)
        ),
    )
    return (
        split_fields(matched_df, needed)
        .withColumns(derived_columns)
        .select("*", typed_columns)
    )


def typed_field(name: str) -> Column:
    """Return a `source_rows` field by name: numeric for a year or a measure, otherwise a string.

    The value is null for rows whose table does not have the field.
    """
    if name == "year":
        return F.col("year")
    if layout_indices := [
        index for index, layout in enumerate(LAYOUTS) if layout.measure == name
    ]:
        return F.when(F.col("layout").isin(layout_indices), F.col("measure")).alias(
            name
        )
    return _field(name).alias(name)


def with_named_fields(
    df: DataFrame, countries: Collection[str] = DUMP_COUNTRIES
) -> DataFrame:
    """Apply `source_rows` and add a string column for each other field these countries require.

    A field is null for rows whose table does not have it.
    """
    layouts = [layout for layout in LAYOUTS if layout.country_code in countries]
    field_names = {
        name for layout in layouts for name in layout.required if name != layout.measure
    }
    return source_rows(
        df, needed=max(len(layout.required) for layout in layouts)
    ).withColumns({name: _field(name) for name in sorted(field_names - {"year"})})
