"""Extract the national records from the raw files and log row counts for each stage."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.errors import MalformedRowsError
from burdenhouse.functions.literals import create_literal_df
from burdenhouse.model import PAIR_NAMES
from burdenhouse.operators.staging import materialize
from burdenhouse.plans.extraction.tally import (
    COUNTRY_RULES,
    build_conformed_records,
    aggregate_dumps,
    aggregate_exports,
)
from burdenhouse.sources.dump_layouts import DUMP_COUNTRIES, LAYOUTS
from burdenhouse.sources.exports import ESTIMATE_KINDS
from burdenhouse.sources.raw_files import PackedFiles, RawFiles

log = logging.getLogger(__name__)

ALL_COUNTRIES = tuple(COUNTRY_RULES)

_UNPARSEABLE_STAGES = ("set_aside", "stops_strict")


@dataclass(frozen=True)
class Extraction:
    """The result of one scan of the raw files. Records and metrics need no further scan."""

    tally: DataFrame
    countries: Sequence[str]

    @classmethod
    def read(
        cls, files: RawFiles, countries: Sequence[str] = ALL_COUNTRIES
    ) -> "Extraction":
        aggregates = []
        if dump_countries := [code for code in countries if code in DUMP_COUNTRIES]:
            aggregates.append(
                aggregate_dumps(files.dump_rows(dump_countries), dump_countries)
            )
        if "CHE" in countries:
            aggregates.append(aggregate_exports(files.export_lines(ESTIMATE_KINDS)))
        # The code lists bound the result size, so coalesce to one partition to avoid later shuffles.
        return cls(
            materialize(reduce(DataFrame.unionByName, aggregates)).coalesce(1),
            countries,
        )

    @cached_property
    def records(self) -> DataFrame:
        return materialize(
            build_conformed_records(self.tally, self.countries).coalesce(1)
        )

    @cached_property
    def metrics(self) -> DataFrame:
        """`row_count` per country, stage and subject; 0 where nothing was found.

        The stages are `parsed`, `set_aside` and `stops_strict` per dump table, `filtered` per
        export kind, and `extracted` per pair.
        """
        unpivot_expr = (
            "stack(3, if(country_code = 'CHE', 'filtered', 'parsed'), source, row_count,"
            " 'set_aside', source, set_aside, 'stops_strict', source, stops_strict)"
            " AS (stage, subject, row_count)"
        )
        counts = [
            self._zero_counts(),
            self.tally.selectExpr("country_code", unpivot_expr).filter("row_count > 0"),
            self.records.selectExpr("country_code", "'extracted'", "pair", "1L"),
        ]
        return (
            reduce(DataFrame.union, counts)
            .coalesce(1)
            .groupBy("country_code", "stage", "subject")
            .agg(F.sum("row_count").alias("row_count"))
        )

    def _zero_counts(self) -> DataFrame:
        metric_keys = [
            *(
                (layout.country_code, stage, layout.table_name)
                for layout in LAYOUTS
                for stage in ("parsed", *_UNPARSEABLE_STAGES)
            ),
            *(("CHE", "filtered", kind) for kind in ESTIMATE_KINDS),
            *(
                (code, "extracted", pair)
                for code in ALL_COUNTRIES
                for pair in PAIR_NAMES
            ),
        ]
        return create_literal_df(
            self.tally.sparkSession,
            [(*key, 0) for key in metric_keys if key[0] in self.countries],
            country_code="string",
            stage="string",
            subject="string",
            row_count="bigint",
        )


def extract_records(
    files: RawFiles, countries: Sequence[str] = ALL_COUNTRIES, strict: bool = False
) -> DataFrame:
    """Extract conformed records for the given countries and log each stage's row counts.

    Rows with an unparseable measure or year are skipped with a warning. With `strict`, they
    raise `MalformedRowsError` unless their codes would filter them out anyway. A source without
    files raises `MissingSource`.
    """
    extraction = Extraction.read(files, countries)
    unparseable_by_stage = {stage: [] for stage in _UNPARSEABLE_STAGES}
    for country, stage, subject, row_count in sorted(extraction.metrics.collect()):
        log.info("%s %s %s: %d", country, stage, subject, row_count)
        if stage in unparseable_by_stage and row_count:
            unparseable_by_stage[stage].append(f"{row_count} in {country} {subject}")
    skipped, strict_failures = (
        ", ".join(counts) for counts in unparseable_by_stage.values()
    )
    if skipped:
        log.warning("rows set aside as unreadable: %s", skipped)
        log.warning("rows that would stop a strict load: %s", strict_failures or "none")
    if strict_failures and strict:
        raise MalformedRowsError(f"unreadable rows: {strict_failures}")
    return extraction.records


@query
def usa_extract(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Extract conformed USA records from the SQL dumps by direct attribution."""
    return extract_records(PackedFiles(spark, data_dir), ["USA"], strict)


@query
def deu_extract(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Extract conformed DEU records from the SQL dumps: rate * population * fixed fraction."""
    return extract_records(PackedFiles(spark, data_dir), ["DEU"], strict)


@query
def swe_extract(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Extract conformed SWE records from the registry dumps: deaths * fixed fraction."""
    return extract_records(PackedFiles(spark, data_dir), ["SWE"], strict)


@query
def che_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract conformed CHE records from the total and attributable CSV exports."""
    return extract_records(PackedFiles(spark, data_dir), ["CHE"])


@query
def etl_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extraction metrics: rows parsed, filtered and extracted for each country."""
    files = PackedFiles(spark, data_dir, missing_is_empty=True)
    return Extraction.read(files).metrics.filter(
        ~F.col("stage").isin(*_UNPARSEABLE_STAGES)
    )
