"""USA: direct attribution, driven by the attributable estimates."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse import codebooks
from burdenhouse.functions.dimensions import within
from burdenhouse.functions.literals import code_to_label, lookup_code
from burdenhouse.model import RECORD_KEY
from burdenhouse.operators.attribution import aggregate_with_attributable, resolve_pair
from burdenhouse.plans.extraction.cells import cell_key_when
from burdenhouse.sources.dump_layouts import USA_TOTALS


def conformed_codes(is_total: Column) -> dict[str, Column]:
    """Map an estimate to the warehouse's pair, sex and age group codes; null if unmapped."""
    return {
        "pair": resolve_pair(
            "cause_id",
            F.col("risk_id"),
            is_total,
            codebooks.USA_CAUSES,
            codebooks.USA_RISKS,
        ),
        "sex_code": lookup_code("sex_id", codebooks.SEX_BY_ID),
        "age_group_code": code_to_label("age_id", codebooks.USA_AGE_IDS),
    }


def death_count_conditions() -> dict[str, Column]:
    """Return the filter conditions that select death counts, regardless of cause and risk."""
    age_ids = [age_id for group in codebooks.USA_AGE_IDS.values() for age_id in group]
    return {
        "measure": F.col("measure_id") == codebooks.USA_DEATHS_MEASURE,
        "metric": F.col("metric_id") == codebooks.USA_NUMBER_METRIC,
        "year": within("year", codebooks.USA_YEARS),
        "sex": within("sex_id", codebooks.SEX_BY_ID),
        "age": F.col("age_id").isin(age_ids),
    }


def is_death_count() -> Column:
    return reduce(operator.and_, death_count_conditions().values())


def cell() -> Column:
    """Build the cell key for death counts.

    The key includes the cause because a total is used only if its cause has attributable deaths.
    """
    codes = conformed_codes(F.col("table_name") == USA_TOTALS.table_name)
    is_eligible = is_death_count() & codes["pair"].isNotNull() & F.isnotnull("measure")
    return cell_key_when(
        is_eligible, cause_id=F.col("cause_id"), year=F.col("year"), **codes
    )


def records(cells: DataFrame) -> DataFrame:
    estimates = cells.withColumns(
        {
            "is_total": F.col("source") == USA_TOTALS.table_name,
            "deaths": F.col("value_sum"),
        }
    )
    return aggregate_with_attributable(estimates, RECORD_KEY, codebooks.USA_CAUSES)
