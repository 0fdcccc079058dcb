"""Code mappings for each national source, and epidemiological constants.

Arguments to `key_by_pair` are in the order smoking, body mass, pollution, alcohol.
"""

from burdenhouse.model import ALCOHOL, POLLUTION, SMOKING, key_by_pair

# Numeric sex codes, shared by all sources that have them.
SEX_BY_ID = {1: "M", 2: "F", 3: "B"}
SINGLE_SEX_BY_ID = {1: "M", 2: "F"}

# USA: modelled estimates of total and attributable deaths.
USA_DEATHS_MEASURE = 1
USA_NUMBER_METRIC = 1
USA_YEARS = range(2014, 2024)
USA_AGE_IDS = {
    "0-14": (1, 23),
    "15-49": range(8, 15),
    "50-69": (25,),
    "70+": (19, 20, 21),
}
USA_RISKS = key_by_pair(99, 108, 85, 102)
USA_CAUSES = key_by_pair((426,), (493, 498), (509, 322), (521,))

# DEU: death rates and populations. The table names are spelled as in the source.
DEU_POPULATION_TABLE = "population"
DEU_RATE_TABLES = key_by_pair(
    "dm_lung_cancer_sdr",
    "dm_ischaemic_heart_sdr",
    "dm_chronic_lover_respiratory_sdr",
    "dm_liver_disiasee_sdr",
)
DEU_EXPOSURE_TABLES = {
    SMOKING.name: "lm_tobaco",
    POLLUTION.name: "em_air_polution",
    ALCOHOL.name: "lm_alcohol_use_disorders",
}
DEU_FRACTIONS = key_by_pair(0.80, 0.15, 0.20, 0.48)

# SWE: registry counts, with the attributable fractions and their published ranges.
SWE_DISEASES = key_by_pair(12, 41, 52, 57)
SWE_FACTORS = {"smoking": 1, "alcohol": 2, "pollution": 3}
SWE_FRACTIONS = key_by_pair(0.75, 0.15, 0.20, 0.55)
SWE_LOW_FRACTIONS = key_by_pair(0.70, 0.10, 0.15, 0.50)
SWE_HIGH_FRACTIONS = key_by_pair(0.80, 0.20, 0.25, 0.60)

# CHE: exports coded by name. Where a pair has two causes, the first includes the second.
CHE_DEATHS_MEASURE = "Deaths"
CHE_NUMBER_METRIC = "Number"
CHE_SEX_BY_NAME = {"Male": "M", "Female": "F"}
CHE_AGE_NAMES = {
    "0-14": ("<5 years", "5-14 years"),
    "15-49": (
        "15-49 years",
        "15-19 years",
        "20-24 years",
        "25-29 years",
        "30-34 years",
        "35-39 years",
        "40-44 years",
        "45-49 years",
    ),
    "50-69": ("50-69 years",),
    "70+": ("70+ years", "70-74 years", "75-79 years", "80+ years"),
}
CHE_AGGREGATE_AGE_NAMES = ("15-49 years", "70+ years")
CHE_ALL_AGES_TEXT = "all ages"
CHE_RISKS = key_by_pair(
    "Smoking",
    "High body-mass index",
    "Particulate matter pollution",
    "High alcohol use",
)
CHE_CAUSES = key_by_pair(
    ("Tracheal, bronchus, and lung cancer",),
    ("Cardiovascular diseases", "Ischemic heart disease"),
    ("Chronic respiratory diseases", "Chronic obstructive pulmonary disease"),
    ("Cirrhosis and other chronic liver diseases",),
)

# CHE: archived exports coded by ID.
CHE_ARCHIVE_LOCATION_TEXT = "swiss"
CHE_ARCHIVE_YEARS = range(2014, 2019)
CHE_ARCHIVE_AGE_IDS = {
    "0-14": range(2, 5),
    "15-49": range(8, 18),
    "50-69": range(18, 22),
    "70+": range(22, 26),
}
CHE_ARCHIVE_RISKS = key_by_pair(99, 108, 380, 102)
CHE_ARCHIVE_CAUSES = key_by_pair((426,), (493,), (509,), (521,))

# Populations and official ranges of attributable deaths for the benchmark year.
BENCHMARK_YEAR = 2017
POPULATIONS = {
    "USA": 326_000_000,
    "DEU": 83_000_000,
    "SWE": 10_500_000,
    "CHE": 8_500_000,
}
PUBLISHED_RANGES = (
    ("USA", SMOKING.name, 100_000, 110_000),
    ("USA", ALCOHOL.name, 23_000, 26_000),
    ("DEU", SMOKING.name, 25_000, 30_000),
)
