"""The warehouse data model: risk-disease pairs, static dimensions and keys."""

from dataclasses import dataclass
from typing import TypeVar

T = TypeVar("T")


@dataclass(frozen=True)
class Pair:
    """A risk factor and the disease it causes. Each pair has its own fact table."""

    name: str
    deaths_column: str
    report_suffix: str
    report_label: str

    @property
    def fact_table(self) -> str:
        return f"fact_{self.name}"


SMOKING = Pair("smoking_lung_cancer", "lung_cancer_deaths", "lc", "smoking_lc")
BMI = Pair("bmi_cardiovascular", "cvd_deaths", "cvd", "bmi_cvd")
POLLUTION = Pair(
    "pollution_respiratory", "respiratory_deaths", "resp", "pollution_resp"
)
ALCOHOL = Pair("alcohol_cirrhosis", "cirrhosis_deaths", "cirr", "alcohol_cirr")
PAIRS = (SMOKING, BMI, POLLUTION, ALCOHOL)
PAIR_NAMES = tuple(pair.name for pair in PAIRS)


def key_by_pair(*values: T) -> dict[str, T]:
    """Map each pair name to its value. Expects four values in the order of `PAIRS`."""
    return dict(zip(PAIR_NAMES, values, strict=True))


# Dimension members as (id, code, name); age groups also have a minimum and maximum age.
COUNTRIES = (
    (1, "CHE", "Switzerland"),
    (2, "DEU", "Germany"),
    (3, "SWE", "Sweden"),
    (4, "USA", "United States"),
)
SEXES = ((1, "M", "Male"), (2, "F", "Female"), (3, "B", "Both"))
AGE_GROUPS = (
    (1, "0-14", "0-14 years", 0, 14),
    (2, "15-49", "15-49 years", 15, 49),
    (3, "50-69", "50-69 years", 50, 69),
    (4, "70+", "70+ years", 70, None),
    (5, "ALL", "All ages", 0, None),
)
YEARS = range(2013, 2024)

SEX_IDS = {code: sex_id for sex_id, code, _ in SEXES}
AGE_GROUP_IDS = {code: age_group_id for age_group_id, code, *_ in AGE_GROUPS}
YEAR_IDS = {year: year_id for year_id, year in enumerate(YEARS, start=1)}

# Maximum lengths of dimension codes and names, in characters.
CODE_LENGTHS = {"country": 3, "region": 20}
NAME_LENGTH = 100

BOTH_SEXES = "B"
ALL_AGES = "ALL"

MEASURES = ("total_deaths", "attributable_deaths")
MEASURE_TYPE = "decimal(15,2)"
SUM_TYPE = "decimal(25,2)"

# The common schema that every national source is conformed to.
RECORD_KEY = ("pair", "country_code", "sex_code", "age_group_code", "year")
RECORD_COLUMNS = (*RECORD_KEY, *MEASURES)

# Unique keys of a fact at national and regional grain.
NATIONAL_CELL_KEY = ("pair", "country_id", "sex_id", "age_group_id", "year_id")
CELL_KEY = ("pair", "country_id", "region_id", "sex_id", "age_group_id", "year_id")
