"""Small edge-case tables with nulls, duplicates, ties, unknown codes and one hot key each.

All data is synthetic, including the malformed files.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from burdenhouse import codebooks
from burdenhouse.model import COUNTRIES, PAIR_NAMES
from burdenhouse.sources.dump_layouts import LAYOUTS

PAIR_VALUES = [*PAIR_NAMES * 3, "diet_diabetes", "Smoking_Lung_Cancer"]
AMOUNTS = [None, 0.0, -9.0, 0.125, 1.0, 2.5, 2.5, 7.75, 40.0, 1250.0]
MEASURE_VALUES = [
    None,
    *map(Decimal, "0 -3.5 0.01 0.5 1 2.5 2.5 7.49 40 98.76 1250.5".split()),
]
USA_CODES = {
    "measure_id": [*[1] * 12, 2, None],
    "metric_id": [*[1] * 12, 3, None],
    "sex_id": [1, 1, 1, 2, 2, 2, 3, 4, None],
    "age_id": [1, 23, 8, 8, 14, 25, 21, 22, None],
    "cause_id": [426, 493, 498, 509, 322, 521, 7, None],
    "year": [2013, 2014, 2014, 2014, 2023, 2023, 2024, None],
}
DEU_SEXES = [
    "Male",
    "MALE",
    " males",
    "FeMale",
    "Male and female",
    "weiblich",
    "",
    None,
]
DEU_TABLES = [layout.table_name for layout in LAYOUTS if layout.country_code == "DEU"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(
        count: int, id_column: str | None, hot_key: dict, **choices
    ) -> list[dict]:
        """Generate random rows with a unique `id_column`; a third of them share `hot_key`."""
        rows = []
        for index in range(count):
            row = {name: rng.choice(values) for name, values in choices.items()}
            rows.append(
                {
                    **row,
                    **(hot_key if index % 3 == 0 else {}),
                    id_column: index * 7 - 50,
                }
            )
        rng.shuffle(rows)
        return rows

    usa_hot_key = dict(
        measure_id=1, metric_id=1, sex_id=1, age_id=8, cause_id=493, year=2014
    )
    usa_choices = dict(
        USA_CODES,
        value=AMOUNTS,
        upper=AMOUNTS,
        lower=AMOUNTS,
        location_id=[1, 2, 2, None],
    )
    start = datetime(2024, 3, 30, 23, 59, 59)
    timestamps = [
        start + timedelta(days, seconds) for days in (0, 1, 2) for seconds in (0, 1)
    ]
    records = generate_rows(
        900,
        "record_id",
        dict(
            pair=PAIR_VALUES[0],
            country_code="USA",
            region_id=1,
            sex_code="M",
            age_group_code="70+",
            year="2017",
            batch_id=0,
        ),
        batch_id=range(150),
        issued_at=timestamps,
        received_at=timestamps,
        pair=PAIR_VALUES,
        country_code=[*["USA", "DEU"] * 8, "usa", "USA ", None],
        region_id=[*[1, 2] * 8, 999, None],
        sex_code=[*"MFB" * 5, "m", "", None],
        age_group_code=[*["70+", "ALL"] * 8, "0\N{EN DASH}14", None],
        year=[
            *["2017", " 2017\t", "+2017", "02013"] * 4,
            "2017.0",
            "2024",
            "9" * 10,
            "",
            None,
        ],
        total_deaths=[
            *AMOUNTS * 3,
            1.005,
            2.675,
            9999999999999.994,
            9999999999999.996,
            -1e300,
        ],
        attributable_deaths=[*AMOUNTS * 5, float("nan"), float("inf")],
    )
    countries = [
        *COUNTRIES,
        (5, "XAA", "Sweden"),
        (6, "LONG", "n" * 101),
        (7, "usa", ""),
    ]
    year_ids = [
        (1, 2071),
        (2, 2013),
        (1, 2017),
        (3, 2017),
        (4, 2015),
        (4, None),
        (5, 2024),
    ]
    return {
        "dump_files": _generate_dump_files(rng),
        "csv_files": _generate_csv_files(rng),
        "usa_fact_disease": generate_rows(
            900, "id", dict(usa_hot_key, location_id=1), **usa_choices
        ),
        "usa_fact_disease_risk": generate_rows(
            2400,
            "id",
            dict(usa_hot_key, location_id=1, risk_id=108),
            risk_id=[99, 108, 85, 102, 5, None],
            **usa_choices,
        ),
        "deu_indicators": generate_rows(
            1500,
            "row_no",
            dict(country="DEU", sex="Male", year=2017),
            source_table=[*DEU_TABLES, "population", "Population"],
            country=["DEU", "DEU-1", "DEU-2", "deu", "", None],
            sex=DEU_SEXES,
            age_group=[
                "0-14",
                "\t15-19 y",
                "49-5",
                "50-69",
                "9" * 30 + "-1",
                "85+",
                "5-",
                None,
            ],
            year=[2012, 2013, 2017, 2023, 2024, None],
            value=AMOUNTS,
        ),
        "swe_disease_data": generate_rows(
            1500,
            "id",
            dict(year_id=1, region_id=1, gender_id=1),
            year_id=[1, 2, 3, 4, 5, 6, 7, None],
            disease_id=[12, 41, 52, 57, 3, None],
            region_id=[1, 2, 3, None],
            gender_id=[1, 2, 1, 2, 3, None],
            total_cases=AMOUNTS,
            death_cases=AMOUNTS,
        ),
        "swe_faktor_data": generate_rows(
            2400,
            None,
            dict(year_id=1, country_region=1, gender_id=1),
            country_region=[1, 2, 3, None],
            year_id=[1, 2, 3, 4, 6, None],
            gender_id=[1, 2, 1, 2, 3, None],
            faktor_id=[1, 2, 3, 4, None],
            value_pct=AMOUNTS[:-1],
        ),
        "swe_rok": [
            dict(row_no=n, year_id=i, year=year) for n, (i, year) in enumerate(year_ids)
        ],
        "dim_country": [
            dict(country_id=country_id, country_code=code, country_name=name)
            for country_id, code, name in countries
        ],
        "dim_region": [
            dict(
                region_id=region,
                country_id=rng.choice([4, 4, 4, 2, 77, None]),
                parent_region_id=rng.choice([*range(1, 13), 999, None]),
                region_code=rng.choice(
                    ["A", "a", "", "\N{GRINNING FACE}" * 20, "x" * 21, None]
                ),
                region_name=rng.choice(["North", "é" * 100, "n" * 101, None]),
                population=rng.choice([1000, 1000, 1000, 3000, 70001, 0, -5, None]),
            )
            for region in range(1, 13)
        ],
        "fact_burden": generate_rows(
            6000,
            "fact_id",
            dict(
                pair=PAIR_VALUES[0],
                country_id=4,
                region_id=1,
                sex_id=1,
                age_group_id=5,
                year_id=5,
            ),
            pair=PAIR_VALUES,
            country_id=[*[4] * 12, 1, 2, 2, 2, 3, 5, 77, None],
            region_id=[*[1, 2] * 8, *range(3, 12), 999, None],
            sex_id=[*[1, 2, 3] * 4, 0, None],
            age_group_id=[1, 2, 3, *[4, 5] * 4, 6, None],
            year_id=[*range(1, 12), *[5] * 6, 0, 12, 2**31 - 1, None],
            total_deaths=MEASURE_VALUES,
            attributable_deaths=MEASURE_VALUES,
        ),
        "burden_records": rng.sample(records + records[:50] + records[:1] * 400, 1350),
    }


def _generate_dump_files(rng: random.Random) -> list[dict]:
    def to_sql_literals(values):
        return ["NULL" if value is None else repr(value) for value in values]

    amounts = [
        *to_sql_literals(AMOUNTS) * 3,
        "''",
        "'12.5'",
        "' 3 '",
        ".5",
        "1e2",
        "1,5",
        "n/a",
        "NaN",
    ]
    choices = {
        **{
            name: [*to_sql_literals(values) * 3, "01", "'1'"]
            for name, values in USA_CODES.items()
        },
        **dict.fromkeys(["value", "death_cases", "value_pct"], amounts),
        "year": [*to_sql_literals(USA_CODES["year"]) * 2, "' 2014'", "2014.0", "''"],
        "risk_id": to_sql_literals([99, 108, 85, 102, None]),
        "sex": to_sql_literals(DEU_SEXES),
        "year_id": ["1", "2", "3", "4", "01", "NULL"],
        "disease_id": ["12", "41", "52", "57", "+12"],
        "gender_id": ["1", "2", "'2'", "3", "NULL"],
    }
    default_choices = [
        "7",
        "7",
        "7",
        "'a, (b) c'",
        r"'it\'s, so'",
        "'it''s'",
        "'å'",
        "",
    ]
    files = []
    for file_id in rng.sample(range(-5, 100), 15):
        country = ("USA", "DEU", "SWE")[len(files) % 3]
        country_layouts = [
            layout for layout in LAYOUTS if layout.country_code == country
        ]
        text = "-- a comment\r\nCREATE TABLE t (a int);\n"
        for layout in [*rng.choices(country_layouts, k=10), rng.choice(LAYOUTS)]:
            rows = []
            for _ in range(40):
                row = [
                    rng.choice(choices.get(name, default_choices))
                    for name in layout.fields
                ]
                length = rng.choice([*[len(row)] * 6, len(layout.required) - 1])
                rows.append(f"({rng.choice([',', ', ']).join(row[:length])})")
            name = rng.choice(["`{}`", "{}", "public.{}"]).format(layout.table_name)
            insert_prefix = rng.choice([str.upper, str.lower])(
                f"insert into {name} (a, b) values"
            )
            text += f"{insert_prefix}\n{rng.choice([',', ', ']).join(rows)} ;\n"
        content = bytearray(text[: len(text) - rng.choice([0, 2, 9])].encode())
        for _ in range(5):
            content.insert(rng.randrange(len(content)), rng.choice(b"\xff\xc3\x80"))
        files.append(
            dict(file_id=file_id, country_code=country, content=bytes(content))
        )
    # The last file overrides the registry's year lookup so that each year has a single ID.
    years = b"INSERT INTO rok VALUES (1,2014),(2,2023),(3,NULL),(4,2024),(01,2015),(NULL,2016),(1)"
    files.append(dict(file_id=2**62, country_code="SWE", content=years))
    files.append(dict(files[0], file_id=101))
    files.append(dict(files[1], file_id=102, country_code="NOR"))
    files.append(dict(file_id=103, country_code="USA", content=b""))
    return [dict(file, path=f"dumps/{file['file_id']}.sql") for file in files]


def _generate_csv_files(rng: random.Random) -> list[dict]:
    choices = {
        "location_name": [
            "Swiss north",
            "Swiss north",
            'The "SWISS", south',
            "Swiß",
            "NA",
        ],
        "measure_name": [*["Deaths"] * 9, "deaths"],
        "metric_name": [*["Number"] * 9, "Rate"],
        "sex_name": [*["Male", "Female"] * 4, "Both", "Male "],
        "age_name": [
            *(
                f"{ages} years"
                for ages in ("<5", "15-49", "20-24", "50-69", "70+", "80+", "95+")
            ),
            "All ages",
            "ALL AGES (crude)",
            "",
        ],
        "cause_name": [*sum(codebooks.CHE_CAUSES.values(), ()), "NULL"],
        "rei_name": [*codebooks.CHE_RISKS.values(), ""],
        "sex_id": ["1", "2", "3", " 1", "4"],
        "age_id": ["2", "17", "18", "025", "7", "x"],
        "cause_id": ["426", "493", "509", "521", "426.0"],
        "rei_id": ["99", "108", "380", "102", ""],
        "risk_id": ["99", "108", "380", "102", "85"],
        "year": [*["2014"] * 5, " 2018 ", "2013", "2024", "NA"],
        "val": ["0", "-9", "0.125", "2.5", " 7.75", "4e1", "", "NA", "1_000"],
    }
    files = []
    for file_id in range(24):
        header = rng.sample(list(choices), len(choices) - rng.choice([0, 0, 1, 2]))
        if file_id % 4 == 0:
            header = [
                name
                for name in header
                if name not in ("rei_id", "risk_id")[: file_id // 8]
            ]
        buffer = io.StringIO()
        buffer.write(rng.choice(["", "\N{BYTE ORDER MARK}", "\n"]))
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n", "\r\n\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(rng.choice([0, 100, 150, 150])):
            line = [*(rng.choice(choices[name]) for name in header), "extra"]
            writer.writerow(line[: len(header) + rng.choice([0, 0, 0, 0, 1, -2])])
        files.append(
            dict(
                file_id=file_id,
                export_kind=("total", "attributable", "archive")[file_id % 3],
                path=f"exports/estimates-{file_id}.csv"
                + rng.choice(["", "", "", ".bak"]),
                content=buffer.getvalue(),
            )
        )
    return [*files, dict(files[0], file_id=24), dict(files[1], file_id=25, content="")]
