"""Synthetic edge-case data: nulls, ties, duplicates, orphaned foreign keys, extreme amounts,
deliberately malformed export lines, and skewed keys that account for a third of all rows.
"""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from spendlake.functions.months import shift_month
from spendlake.reports.defaults import PROJECT_ID
from tests.support.tables import (
    HEADER,
    to_export_line_rows,
    make_charge,
    make_export,
    make_export_line,
    write_tables,
)

# The last two names sort in this order in UTF-8 and in reverse order in UTF-16.
NAMES = ["Alpha", "alpha", "Alpha ", "", "Café", "Café", "Taxi", "～", "\U0001f4b8"]
HIERARCHIES = [
    "org",
    "org/a",
    "org//a/",
    "org/a/b/c",
    "Org/a",
    "/",
    "",
    "org/ a",
    "org/a\n/b",
]
PROJECTS = [PROJECT_ID, "", "～", "\U0001f4b8", *(f"p{n}" for n in range(16))]
SERVICES = ["", *(f"s{n}" for n in range(5))]
SKUS = ["", *(f"k{n}" for n in range(13))]
MAX_AMOUNT = "9999999999999.99"

_MALFORMED_FIELDS = {
    "account_name": [
        '"Acme, ""Inc"""',
        "",
        'Ac"me',
        '"open',
        '"closed"x',
        "Billing account name",
    ],
    "account_id": ["", '""', "A2", '"A,1"'],
    "project_name": [
        "",
        '","',
        "[Charges not specific to a project]",
        "Tax",
        '"Tax"',
        '"a,Tax,b"',
    ],
    "project_id": ["", '""', " ", "never-stored"],
    "project_hierarchy": ["", '"org,/x"', "org\\"],
    "service_name": ["", '""""', " ", "\x00"],
    "service_id": ["", "s-new"],
    "sku_name": ["", '"ends in,"'],
    "sku_id": ["", "k-new"],
    "cost_type": ["", "Tax", "Total"],
    "usage_start_date": ["", "2023-02-29", "2024-1-5", '"2024-01-0,5"', "0001-01-01"],
    "usage_end_date": [
        "",
        "31/01/2024",
        "2024-01-31T00:00",
        " 2024-01-05",
        "0000-01-01",
    ],
    "usage_amount": ["", "n/a", '"1,234.565"', "1e3", ".5", "5.", "+1", "٣"],
    "unrounded_cost": ["", "-0.004", "0" * 45 + "7.5", "0." + "4" * 50, "9" * 50],
    "cost": [
        "",
        "-1.005",
        MAX_AMOUNT + "4",
        MAX_AMOUNT + "5",
        "1.00 ",
        "2.00,extra",
        '2.00,ex"tra',
    ],
}


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = Random(seed)
    facts = [_random_charge(rng) for _ in range(2400)]
    facts += [facts[0]] * 200 + rng.sample(facts, 100)
    facts += [
        make_charge(month * 11, shift_month(date(2023, 1, 1), month), project_id="p-up")
        for month in (1, 2, 3, 4, 5, 7, 8, 9, 10, 12)
    ]
    cost_ids = rng.sample(range(-3000, 30_000), len(facts))
    files = [f"{letter}.csv" for letter in "ABCabcdefghijklé～\U0001f4b8"]

    def make_dimension_rows(ids: list[str], *attributes: list[str]) -> list[tuple]:
        column_values = [
            [*ids, "new-1", "new-2", "new-3", None],
            *([*a, None] for a in attributes),
        ]
        return [
            (rng.choice(files), *map(rng.choice, column_values)) for _ in range(120)
        ]

    chained_skus = [
        ("a.csv", f"chain-{(link + offset) * 7 % 41}", f"link {link}")
        for link in range(40)
        for offset in (0, 1)
    ]
    return write_tables(
        folder,
        projects=[
            (key, rng.choice(NAMES), rng.choice(HIERARCHIES))
            for key in [*PROJECTS, "idle"]
        ],
        services=[(key, rng.choice(NAMES)) for key in [*SERVICES, "idle"]],
        skus=[(key, rng.choice([*NAMES, None, None])) for key in [*SKUS, "idle"]],
        cost_facts=[
            fact | {"cost_id": cost_id} for fact, cost_id in zip(facts, cost_ids)
        ],
        staged_costs=_random_staged_costs(rng, files, facts),
        staged_projects=make_dimension_rows(PROJECTS[:3], NAMES[:2], HIERARCHIES[:2]),
        staged_services=make_dimension_rows(SERVICES, NAMES),
        staged_skus=make_dimension_rows(SKUS[:4], NAMES[:3]) + chained_skus,
        export_lines=rng.sample(
            lines := to_export_line_rows(make_edge_case_exports(seed)), len(lines)
        ),
    )


def make_edge_case_exports(seed: int = 0) -> dict[str, list[str]]:
    rng = Random(seed)

    def make_lines(count: int) -> list[str]:
        return [_random_data_line(rng) for _ in range(count)]

    exports = {
        f"{name}.csv": make_export(
            *make_lines(25), invoice_date=str(_random_invoice_date(rng))
        )
        for name in ("B", "a b+c", "c%20d", "d[1]", "e", "f", "g")
    }
    return exports | {
        "big.csv": make_export(*make_lines(400)),
        "copy-1.csv": ["﻿Invoice_date,2022-03-15", *exports["e.csv"][2:]],
        "copy-2.csv": exports["e.csv"],
        "reordered.csv": make_export(*reversed(exports["e.csv"][3:])),
        "blank-added.csv": [*exports["e.csv"], ""],
        "no-data.csv": make_export(),
        "only-blank.csv": [""],
        "no-header.csv": ["Invoice date,2024-01-31,", " " + HEADER, *make_lines(3)],
        "no-date.csv": [HEADER, *make_lines(5)],
        "late-date.csv": [""] * 7 + make_export(*make_lines(5)),
        "bad-date.csv": ["Invoice date", *make_export(*make_lines(5))],
        "quoted-date.csv": make_export(*make_lines(5), invoice_date='"2024-01-31"'),
        "date-after-header.csv": [HEADER, "Invoice date,2024-02-29", *make_lines(5)],
    }


def _random_invoice_date(rng: Random) -> date:
    month = shift_month(date(2022, 11, 1), rng.randrange(17))
    return (
        month.replace(day=15)
        if rng.random() < 0.1
        else shift_month(month, 1) - timedelta(1)
    )


def _random_amount(rng: Random) -> object:
    if rng.random() < 0.002:
        return rng.choice([MAX_AMOUNT, "-" + MAX_AMOUNT])
    if rng.random() < 0.5:
        return rng.choice([0, "0.01", "-0.01", 2, "2.01", "1.99", 10, -10, 40, 500])
    return Decimal(rng.randrange(-5_000, 30_000)) / 100


def _random_charge(rng: Random) -> dict:
    invoice_date = _random_invoice_date(rng)
    start_date = invoice_date - timedelta(rng.choice([-20, 0, 14, 30, 30, 200]))
    foreign_keys = {
        "project_id": rng.choice([*PROJECTS, None, "new-1"]),
        "service_id": rng.choice([*SERVICES, None, "new-2"]),
        "sku_id": rng.choice([*SKUS, None, "new-3"]),
    }
    if rng.random() < 1 / 3:
        foreign_keys = {"project_id": PROJECT_ID, "service_id": "s0", "sku_id": "k0"}
    return make_charge(
        _random_amount(rng),
        invoice_date,
        credit_type=rng.choice([None] * 6 + ["Promo", "promo", ""]),
        cost_type=rng.choice(["Usage"] * 6 + ["Adjustment", None]),
        usage_start_date=start_date,
        usage_end_date=start_date
        + timedelta(rng.choice([-3, 0, 0, 6, 15, 30, 30] * 8 + [365])),
        usage_amount=rng.choice([None, _random_amount(rng), _random_amount(rng), 8]),
        usage_unit=rng.choice(["hour"] * 4 + ["Hour", None]),
        **foreign_keys,
    )


def _random_staged_costs(
    rng: Random, files: list[str], facts: list[dict]
) -> list[dict]:
    """Generate staged rows, a third of them in one file, with many duplicate or existing keys."""
    charge_pool = rng.sample(facts, 100) + [_random_charge(rng) for _ in range(150)]
    required_cols = [
        "usage_start_date",
        "usage_end_date",
        "unrounded_cost",
        "cost",
        "invoice_date",
    ]
    rows = []
    for line_no in range(1, 901):
        file_name = rng.choice(files + [files[5]] * 8)
        row = rng.choice(charge_pool) | {"cost": _random_amount(rng)}
        if file_name in files[::3]:
            row |= {rng.choice(required_cols): None} if rng.random() < 0.2 else {}
        elif any(str(value).startswith("new-") for value in row.values()):
            continue
        landed_at = f"2024-04-0{rng.randint(1, 4)}T23:30:00.000001"
        rows.append(
            row | {"file_name": file_name, "line_no": line_no, "landed_at": landed_at}
        )
    return rows


def _random_data_line(rng: Random) -> str:
    if rng.random() < 0.12:
        footer = "," * 10 + rng.choice(["Total", "Rounding", '"Total"']) + "," * 6
        return rng.choice(
            ["", ",,,", "too,short", footer, footer + str(_random_amount(rng))]
        )
    fields = {
        "cost": str(_random_amount(rng)),
        "credit_type": rng.choice(["", "Promo"]),
        "project_id": rng.choice(PROJECTS[:8]),
        "service_id": rng.choice(SERVICES[:3]),
        "sku_id": rng.choice([*SKUS[:3], f"rare-{rng.randrange(40)}"]),
        **{
            name: rng.choice(NAMES)
            for name in ("project_name", "service_name", "sku_name")
        },
    }
    for name in rng.sample(list(_MALFORMED_FIELDS), rng.choice([0, 0, 1, 2])):
        fields[name] = rng.choice(_MALFORMED_FIELDS[name])
    return make_export_line(**fields)
