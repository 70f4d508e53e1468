"""Generate small warehouse and source tables of edge cases. All names, phone numbers and data errors are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from gondola.schemas import CATALOGUE_FIELDS, RESERVED_LABELS, SURVEY_FIELDS
from tests.support import make_fact

TEXTS = [
    None,
    "",
    " ",
    "Centro",
    "centro",
    "Centro ",
    "São",
    "Sa\u0303o",
    'a "b"; c',
    '"',
    "\\",
    "😀" * 21,
    "NA",
]
PADDED_TEXTS = ["A" + " " * width + "B" for width in (1, 5, 6, 7, 12)]
CATEGORIES = [
    None,
    "",
    "HORTA E POMAR",
    "HORTA E POMAR ",
    "SUCOS, CHÁS E AFINS",
    "AÇOUGUE",
    "Desconhecido",
]
PRODUCT_NAMES = [
    None,
    "Broa Tavolim",
    "Broa Tavolim",
    "BROA doce",
    "Bróa",
    " Chá; verde ",
    '"Mel" 100%',
    "",
]
INVALID_CODES = [
    None,
    "",
    "12A",
    "-3",
    "+4",
    "1.00",
    "1e2",
    "\t4",
    "4\n",
    "9" * 19,
    "٣",
]
INVALID_DATES = [None, "", "31/02/2019", "29/02/1500", "7/25/2019", "1/7/19"]
INVALID_DATES += ["2019-07-01", "01/01/1900", "1/1/0000", "1/7/20190"]
DUMP_DATES = [
    "2019-07-31",
    "2019-07-01 23:59",
    "1/7/2019 08:00:59",
    "2019-7-1",
    "1/7/2019 24:00",
    "1/7/2019  08:00",
]
EDGE_CASE_PRICES = [
    None,
    "",
    "0",
    "-1,5",
    "4.595",
    "4,594999",
    " 4 ",
    "1.234,56",
    "R$ 4,59",
    "4,",
    ",5",
    "4," + "9" * 50,
]
PACK_SIZES = [
    "500GR",
    "1.5LT",
    "\t5KG ",
    "0UN",
    "1000ML",
    "1LT",
    "KG",
    "1,5LT",
    "5 KG",
    "",
    "7",
    None,
]


def _generate_code(rng: Random, value: int) -> str | None:
    if rng.random() < 0.03:
        return rng.choice(INVALID_CODES)
    return rng.choice(["{}", "{}", "{}", "{}.0", "00{}", " {} "]).format(value)


def _hot(rng: Random, max_key: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randint(1, max_key)


def _generate_survey_row(rng: Random, day: date) -> list:
    date_text = rng.choice(
        [f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/{day.year}", f" {day:%d/%m/%Y} "]
    )
    return [
        rng.choice(INVALID_DATES) if rng.random() < 0.08 else date_text,
        rng.choice(
            EDGE_CASE_PRICES
            if rng.random() < 0.2
            else ["4,50", "4.5", "4,99", "5,00", "19,90", "1,00"]
        ),
        _generate_code(rng, _hot(rng, 16)),
        _generate_code(rng, rng.choice([16, 16, 2, 123])),
        _generate_code(rng, rng.choice([1, 2, 32, 45678])),
        rng.choice(["RUA UM", "RUA UM", None]),
        _generate_code(rng, rng.choice([9, 10])),
        rng.choice(TEXTS[:3]),
        rng.choice(["1000000010", "1000000010.0", "10.0.0", None]),
        rng.choice(["REDE", '"REDE" A; B']),
        "EMPRESA",
        _generate_code(rng, rng.choice([1, 2, 43, 77, 10**18 - 1])),
        rng.choice(TEXTS + PADDED_TEXTS),
        rng.choice([None, "CURITIBA", "VILA"]),
        _generate_code(rng, rng.randint(1, 4)),
        rng.choice(TEXTS),
        rng.choice(TEXTS[:4]),
        _generate_code(rng, rng.randint(1, 6)),
        rng.choice(["ÿ", "Ａ", "😀", None]),
        "KG",
    ]


def _generate_catalogue_row(rng: Random) -> list:
    return [
        _generate_code(rng, rng.randint(1, 14)),
        rng.choice(PRODUCT_NAMES),
        rng.choice(CATEGORIES),
        None,
        rng.choice(PACK_SIZES),
    ]


def _generate_raw_lines(
    rng: Random, fields: tuple[str, ...], rows: list[list]
) -> list[tuple]:
    def format_csv_field(value: str | None) -> str:
        if value is None:
            return rng.choice(["", "NA", "N/A", "NULL", "NaN", '""'])
        value = value.replace("\n", "")
        return (
            '"' + value.replace('"', '""') + '"'
            if ";" in value or value.startswith('"')
            else value
        )

    header, csv_lines = ";".join(fields).upper(), [
        ";".join(map(format_csv_field, row)) for row in rows
    ]
    csv_lines += [
        header,
        "",
        " ",
        "#;" * (len(fields) - 1),
        ";" * (len(fields) - 1),
        csv_lines[0],
        csv_lines[1] + ";",
        '1;"2;3"',
    ]
    rng.shuffle(csv_lines)
    raw_rows = [
        (3 * i - 10, f"part{i // 150}.csv", line)
        for i, line in enumerate([header, *csv_lines])
    ]
    rng.shuffle(raw_rows)
    return raw_rows


def _generate_dimensions(rng: Random) -> dict[str, list]:
    reserved_members = RESERVED_LABELS.items()
    days = [
        date(2019, 2, 1) + timedelta(offset)
        for offset in range(170)
        if offset % 40 != 7
    ] + [date(2019, 3, 1)]
    calendar = [
        (
            2 * key,
            day,
            2019,
            1,
            day.month,
            day.day,
            1,
            f"S{day.month // 3}",
            1,
            1,
            f"{day:%a}",
        )
        for key, day in enumerate(days)
    ]
    store_codes = [
        ("16", "0001"),
        ("16", "0032"),
        ("02", "0001"),
        ("16", "0001"),
        ("016", "1"),
        ("123", "0002"),
        ("X", "1"),
        ("02", "0002"),
    ]
    stores = [
        (
            key,
            chain + branch,
            chain,
            branch,
            rng.choice(TEXTS),
            rng.choice(["1", " 1", "123456"]),
            "LOJA",
            rng.choice([None, " ", f"10000000{key}", "1000000099"]),
            rng.choice(TEXTS),
            rng.choice(TEXTS[:5]),
        )
        for key, (chain, branch) in enumerate(store_codes, 1)
    ]
    sizes = [500.0, 1.5, 2.0, 1000.0, 0.0, float("inf")]
    products = [
        (
            key,
            key % 10,
            rng.choice(PRODUCT_NAMES),
            rng.choice(CATEGORIES),
            rng.choice(sizes),
        )
        for key in range(3, 13)
    ]
    products += [
        (0, 13, "Zero", None, 1.0),
        (1, 1, PRODUCT_NAMES[1], CATEGORIES[2], 500.0),
        (2, 2, PRODUCT_NAMES[1], CATEGORIES[4], 1.0),
    ]
    return {
        "d_data": calendar
        + [
            (key, date(1900, 1, 1), *[key] * 5, label, key, key, label)
            for key, label in reserved_members
        ],
        "d_estabelecimento": stores
        + [
            (key, *[str(key)] * 3, label, str(key), *[label] * 4)
            for key, label in reserved_members
        ],
        "d_produto": products
        + [(key, key, label, label, float(key)) for key, label in reserved_members],
        "d_bairro": [
            (-3, -3, "Desconhecido", "Desconhecido"),
            (1, 1, "A", "X"),
            (2, 1, "a", "X"),
            (3, 43, "A", ""),
            (5, 2, TEXTS[-2], "Y"),
        ],
        "d_embalagem": [
            (1, 1, "SACO", None),
            (2, 1, None, "SC"),
            (3, 2, None, None),
            (4, 1, "SACO", "SACO"),
        ],
        "d_unidade_medida": [
            (1, 1, None, "GR"),
            (2, 2, "QUILO", "KG"),
            (3, 2, "Quilo", "kg"),
            (4, 3, "L", "LT"),
            (5, 4, "M", "ML"),
        ],
    }


def _generate_facts(rng: Random) -> list[dict]:
    prices = [
        "4.50",
        "4.50",
        "4.50",
        "5.00",
        "5.00",
        "4.99",
        "4.05",
        "1.50",
        "13.50",
        "13.51",
    ]
    prices += ["0", "-2.00", None, "1234567.89"]
    facts = []
    for _ in range(2500):
        offset = rng.choice(range(-20, 148, 3))
        day = date(2019, 2, 1) + timedelta(offset)
        store_key = rng.choice([-3, 0, 99]) if rng.random() < 0.05 else _hot(rng, 8)
        product_key = (
            rng.choice([-3, -3, 0, 99]) if rng.random() < 0.1 else _hot(rng, 12)
        )
        if (store_key, day.month) in ((2, 4), (3, 5), (3, 6)):
            continue
        overrides = {
            "sk_data": (
                rng.choice([-3, 5, 8])
                if offset < 0 or rng.random() < 0.03
                else 2 * offset
            ),
            "sk_bairro": rng.choice([1, 1, 2, 3, 5, -3, 4]),
            "sk_embalagem": rng.choice([1, 1, 1, 2, 3, 4, -3]),
            "sk_unidade_medida": rng.randint(1, 5),
            "dt_carga": datetime(2019, rng.choice([day.month, day.month, 7]), 28, 6),
        }
        facts += [
            make_fact(store_key, product_key, day, rng.choice(prices), **overrides)
        ] * rng.choice([1, 1, 1, 2])
    return facts


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Return the rows of each input table. Facts are skewed: one product and one store each account for over a third."""
    rng = Random(seed)
    staging_rows = []
    for row_id in rng.sample(range(-50, 5000), 1500):
        received_at = datetime(2019, 7, 1) + timedelta(
            days=rng.choice([0, 1, 9, 30, 31, 200]), hours=rng.choice([0, 23])
        )
        day = received_at.date() - timedelta(
            rng.choice([-1, 0, 1, 2, 5, 7, 8, 8, 11, 35])
        )
        staging_rows.append(
            (
                row_id,
                f"{received_at:%m%d}.csv",
                received_at,
                *_generate_survey_row(rng, day),
            )
        )
    dump_rows = [
        _generate_survey_row(rng, date(2019, 6, 25) + timedelta(rng.randint(0, 42)))
        for _ in range(400)
    ]
    for row, date_text in zip(dump_rows, DUMP_DATES * 5):
        row[0] = date_text
    return {
        **_generate_dimensions(rng),
        "f_pesquisa": _generate_facts(rng),
        "stg_pesquisa": staging_rows,
        "stg_produto": [
            (row_id, *_generate_catalogue_row(rng))
            for row_id in rng.sample(range(-5, 500), 40)
        ],
        "csv_pesquisa": _generate_raw_lines(rng, SURVEY_FIELDS, dump_rows),
        "csv_produto": _generate_raw_lines(
            rng, CATALOGUE_FIELDS, [_generate_catalogue_row(rng) for _ in range(40)]
        ),
    }
