"""A small edge-case dataset. All names and corrupted text in it are synthetic test data."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart import schemas, shop

Tables = dict[str, list[tuple]]

EDGE_CASE_STRINGS = [
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    " ",
    "#1",
    "😀" * 20,
    "😀" * 21,
    "",
    "null",
]
PRODUCTS = ["000042"] * 8 + ["42", "007", "7", "А1", "a1", "A1", "Z9", "ﬀ", "𝔸"]
PLACES = [
    ("Нижегородская обл", "Верхов"),
    ("Рязанская обл", "Верхов"),
    ("респ Татарстан", "Низов"),
    ("РЕСП ТАТАРСТАН", " низов "),
    ("Дальний край", "Глухов"),
    (None, "Низов"),
    ("Рязанская обл", None),
    (None, None),
]
BIRTHDATES = [
    date(2004, 2, 29),
    date(2006, 2, 28),
    date(2006, 3, 1),
    date(1937, 8, 31),
    date(1937, 9, 1),
]
MONDAYS = [
    datetime(2023, 8, 28),
    datetime(2024, 1, 1),
    datetime(2024, 2, 26),
    datetime(2024, 5, 6),
]
EDGE_CASE_FIELD_VALUES = {
    0: [
        "",
        None,
        "+7",
        " 007 ",
        "7.0",
        "9223372036854775807",
        "9223372036854775808",
        "7\n",
        "\t7",
        "٧",
        "-3",
    ],
    1: [None, *EDGE_CASE_STRINGS],
    2: [
        "",
        None,
        "2.0",
        "abc",
        "2147483647",
        "2147483648",
        "-2147483648",
        "４",
        "1e1",
        "+",
        "  ",
        "0" * 40 + "1",
    ],
    3: [
        "NaN",
        "9,90",
        "10.005",
        "-10.005",
        ".5",
        "5.",
        "1e3",
        "9999999999999999.99",
        "9999999999999999.995",
        None,
    ],
    4: ["north", "East ", "я" * 50, "я" * 51, None, *EDGE_CASE_STRINGS],
    5: [
        *(
            "2024-02-30 10:00:00",
            "2024-02-29 23:59:59",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
            "2024-01-01",
        ),
        *(
            "0000-01-01 00:00:00",
            "0001-01-01 00:00:00",
            "1582-10-10 00:00:00",
            "2024-03-10 02:30:00",
            None,
        ),
        *(
            "2024-01-01T10:00:00",
            " 2024-01-01 00:00:00 ",
            "2024-04-01 00:00:00",
            "01.02.2024 10:00:00",
        ),
    ],
}


def write_tables(folder: Path, tables: Tables) -> str:
    """Write the dataset to ``folder`` as Parquet files. Omitted tables are written empty."""
    for name, ddl in schemas.DATASET_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables() -> Tables:
    """Generate the edge-case tables deterministically from a fixed seed."""
    rng = random.Random(7)
    signups = [_generate_person(rng) for _ in range(150)]
    signups += [
        ("я" * length, *_generate_person(rng)[1:7], datetime(2024, 7, 1), 1)
        for length in (50, 51)
    ]
    return {
        **_generate_batch_tables(rng),
        **_generate_sheet_tables(),
        "shop_orders": _numbered(_generate_orders(rng), first=-5, step=3),
        "shop_customers": _numbered(
            [_generate_person(rng) for _ in range(120)], first=-3
        ),
        "signups": _numbered(signups),
    }


def _numbered(rows: list[tuple], first: int = 1, step: int = 1) -> list[tuple]:
    return [(first + step * index, *row) for index, row in enumerate(rows)]


def _inject_nulls(rng: random.Random, row: tuple, null_rate: float) -> tuple:
    return tuple(None if rng.random() < null_rate else value for value in row)


def _generate_sale(rng: random.Random, week_start: datetime) -> tuple:
    """Generate a sale from a skewed distribution: one customer gets a third of the sales, and timestamps often tie."""
    customer_id = 1 if rng.random() < 1 / 3 else rng.randint(-5, 130)
    offset = timedelta(
        days=rng.choice([0, 0, 3, 6, 7]),
        minutes=30 * rng.randint(0, 13),
        seconds=rng.randint(-1, 1),
    )
    quantity = rng.randint(-1, 15)
    amount = quantity * Decimal(
        rng.choice(["10.00", "10.00", "11.00", "11.01", "9.00", "8.99"])
    )
    return (
        customer_id,
        rng.choice(PRODUCTS),
        quantity,
        amount,
        rng.choice(shop.REGIONS),
        week_start + offset,
    )


def _generate_orders(rng: random.Random) -> list[tuple]:
    orders = [
        _inject_nulls(rng, _generate_sale(rng, rng.choice(MONDAYS)), 0.02)
        for _ in range(900)
    ]
    orders += [_generate_sale(random.Random(seed), MONDAYS[1]) for seed in range(20)]
    orders += [orders[0]] * 60 + rng.sample(orders, 40)
    orders += [
        (2, text, 1, Decimal(1), rng.choice([text, "North"]), MONDAYS[1])
        for text in EDGE_CASE_STRINGS * 2
    ]
    orders += [
        (3, "007", 2**31 - 1, Decimal("9999999999999999.99"), "West", MONDAYS[3])
    ] * 3
    timestamps = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(9999, 12, 1),
        datetime(2024, 9, 2),
    ]
    timestamps += [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 0, 0, 1),
        datetime(2024, 12, 24),
    ]
    orders += [(4, "7", 1, Decimal(10), "South", timestamp) for timestamp in timestamps]
    rng.shuffle(orders)
    return orders


def _generate_person(rng: random.Random) -> tuple:
    names = (
        rng.choice(["Аля", "АЛЯ ", "Боря", "Валя", "Гуля", "Даня", " "]),
        rng.choice(["Первых", "первых", "Вторых", "Третьих", "Пятых", "Шестых", ""]),
        rng.choice(["Ильич", "Лукич", "Фомич", "Кузьмич"]),
    )
    address = rng.choice([None, "", *(f"ул. Тихая, д. {house}" for house in range(30))])
    birthdate = rng.choice(BIRTHDATES)
    signup_times = [
        datetime(2022, 2, 28),
        datetime(2022, 3, 1),
        datetime(2024, 2, 29),
        datetime(1950, 1, 1),
        *MONDAYS,
    ]
    signup_times += [
        datetime(2024, 6, 3),
        datetime(2024, 8, 31, 23, 59, 59),
        datetime(2024, 9, 1),
    ]
    category = rng.choice([-1, 0, 1, 1, 2, 2, 3, 4, 9])
    location = rng.choice([*PLACES, ("рязанская обл.", "Верхов"), ("???", "Нигдев")])
    return _inject_nulls(
        rng,
        (*names, *location, address, birthdate, rng.choice(signup_times), category),
        0.06,
    )


def _generate_batch_tables(rng: random.Random) -> Tables:
    def make_rows(
        week_start: datetime, num_valid: int, num_null: int = 0
    ) -> list[tuple]:
        return [
            tuple(map(str, _generate_sale(rng, week_start))) for _ in range(num_valid)
        ] + [(None,) * 6] * num_null

    edge_case_rows = [
        (*row[:index], value, *row[index + 1 :])
        for index, values in EDGE_CASE_FIELD_VALUES.items()
        for value, row in zip(values, make_rows(MONDAYS[1], len(values)), strict=True)
    ]
    duplicate_orders = [
        tuple(map(str, _generate_sale(random.Random(seed), MONDAYS[1])))
        for seed in range(20)
    ]
    misformatted_rows = [
        ("5.0", "007", " 2.0 ", "20,50", "East", "03.01.2024 10:00:00")
    ] * 19
    deliveries = [
        (
            "North_2024_2.csv",
            datetime(2024, 1, 9, 12, 45),
            make_rows(MONDAYS[1], 900) + edge_case_rows + duplicate_orders * 2,
        ),
        ("South_2024_2.csv", datetime(2024, 1, 9, 12, 45, 1), edge_case_rows),
        (
            "East_2024_2.csv",
            datetime(2024, 1, 8),
            misformatted_rows + make_rows(MONDAYS[1], 0, 1),
        ),
        ("West_2024_2.csv", datetime(2024, 1, 8), []),
        (
            "North_2024_10.csv",
            datetime(2024, 4, 1),
            duplicate_orders + make_rows(MONDAYS[2], 20),
        ),
        ("North_2024_10.csv", datetime(2024, 3, 4), duplicate_orders * 2),
        ("North_2023_36.csv", datetime(2023, 9, 4), make_rows(MONDAYS[0], 30)),
        ("South_2024_20.csv", datetime(2024, 5, 13), make_rows(MONDAYS[3], 19, 1)),
        ("East_2024_20.csv", datetime(2024, 5, 13), make_rows(MONDAYS[3], 18, 1)),
        ("West_2024_20.csv", datetime(2024, 5, 13), make_rows(MONDAYS[3], 5, 5)),
        ("West_2024_20.csv", datetime(2024, 5, 13), make_rows(MONDAYS[3], 25)),
        ("East_2024_02.csv", datetime(2024, 7, 1), make_rows(MONDAYS[1], 10)),
        ("North_2023_36.csv", datetime(2023, 10, 2), []),
    ]
    files = _numbered([(name, landed_at) for name, landed_at, _ in deliveries])
    rows = [
        (file[0], *row)
        for file, (_, _, file_rows) in zip(files, deliveries, strict=True)
        for row in file_rows
    ]
    return {"batch_files": files, "batch_rows": [*rows, (99, *schemas.SALE_FIELDS)]}


def _generate_sheet_tables() -> Tables:
    goods = [
        ("000042", "нет"),
        ("000042", "10,00"),
        ("000042", "12"),
        ("42", " 9.995 "),
        ("007", "10"),
        ("7", "-10"),
    ]
    goods += [
        ("007", "10,0"),
        ("А1", "1 234,50"),
        ("a1", "0"),
        ("A1", None),
        (None, "5"),
        ("", "5"),
        ('a,"b"', "1"),
    ]
    populations = ["5000", " 300 ", "2147483647", "700", "0", "100", "100", "100"]
    cities = [
        (*location, population)
        for location, population in zip(PLACES, populations, strict=True)
    ]
    cities += [(*PLACES[0], "+5000"), (*PLACES[1], "12 000"), ("", "Пустов", "10")]
    addresses = [
        (*location, text)
        for location in PLACES[1:]
        for text in ["д. 1", "д. 1", 'д. "2",\nкв. 3', " ", "", None]
    ]
    names = [
        ("Аля", "ж"),
        ("аля ", "ж"),
        ("Боря", "м"),
        ("Валя", "м"),
        ("Валя", "ж"),
        ("Гуля", "m"),
        (None, "м"),
    ]
    person_names = [
        (kind, *name) for kind in ("first_name", "second_name") for name in names
    ]
    person_names.append(("surname", "Лукич", "м"))
    sheets = {
        "goods": goods,
        "cities": cities,
        "addresses": addresses,
        "person_names": person_names,
    }
    return {name: _numbered(rows) for name, rows in sheets.items()}
