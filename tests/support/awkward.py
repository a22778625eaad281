"""Generate a small test dataset in which nearly every row is an edge case.

All data is synthetic, and much of it is deliberately malformed. A small pool of ids and dates
is reused across many rows to cover every kind of key collision between files and tables.
"""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support.folders import DataFolder, write_dataset
from tillcast.schemas import HEADERS, RAW_COLUMNS

FIRST_DAY = date(2021, 11, 29)
IDS = [f"I-{number}" for number in range(500)]
EDGE_CASE_IDS = ["Unknown", "Unknown", "i-1", "I-1 ", "NA", "", "#7", "\ufeffI-2"]
BRANCHES = ["A", "A", "A", "a", "A ", "B, east", "", "NA", "Ｚ", "😀", None]
CITIES = ["North", "North", "Köln", "Ko\u0308ln", 'The "Bay"', None]
LINES = [
    "Food",
    "Food",
    " Food",
    'TV 32" up',
    "a\\",
    '\\"',
    "two\nlines",
    "cr\rhere",
    "crlf\r\nx",
]
LINES += ["", "null", "Ｚ", "😀", '"', "long " * 900, None]
NUMBERS = [
    "1e2",
    " 7.5 ",
    "+3",
    ".5",
    "5.",
    "-0",
    "-2",
    "3.0",
    "12,50",
    "1d",
    "0x10",
    "1e999",
]
NUMBERS += ["Infinity", "٣", "4\n", "\t4", "NaN", "", ".", None]
DATES = [
    "2/30/2024",
    "2024-01-05",
    "2024-13-01",
    "1/5/24",
    " 1/5/2024",
    "1/5/2024 0:00",
]
DATES += ["1/1/1677", "1/1/2262", "1/5/2024\n", "N/A", None]
TIMES = ["9:05", "09:05:59", "23:59", "24:00", "7:60", "1:08 PM", "12:00\n", None]
AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -40.0, 1 / 3, 21.0, 21.0]


def write_edge_case_dataset(folder: Path, seed: int = 7) -> DataFolder:
    rng = random.Random(seed)
    products = [_generate_stored_invoice(rng) for _ in range(900)]
    products += rng.choices(products, k=40)
    for num_days, line in enumerate(
        ["one day", "two days", "three days", "four days"], start=1
    ):
        days = [FIRST_DAY + timedelta(400 + offset) for offset in range(num_days)]
        products += [
            _generate_stored_invoice(rng) | {"product_line": line, "sale_date": d}
            for d in days
        ]
    return write_dataset(
        folder,
        {
            "stored_products": _drop_random_invoices(rng, products),
            "stored_sales": _drop_random_invoices(
                rng, [_generate_sale(rng, row) for row in products]
            ),
            "stored_inventory": _drop_random_invoices(
                rng, [_generate_inventory_row(rng, r) for r in products]
            ),
            "invoice_feed": _generate_feed(rng),
            "invoice_uploads": _generate_uploads(rng),
            "stock_on_hand": [_generate_lot(rng, lot_id) for lot_id in range(250)],
            "supplier_lead_times": [
                _generate_offer(rng, offer_id) for offer_id in range(150)
            ],
        },
    )


def _maybe_inject_edge_case(
    rng: random.Random, value: object, edge_cases: list, rate: float = 0.12
) -> object:
    return rng.choice(edge_cases) if rng.random() < rate else value


def _generate_id_and_date(rng: random.Random, ids: list[str]) -> tuple[str, date]:
    index = rng.randrange(len(ids))
    day = FIRST_DAY + timedelta(index * 3 + rng.choice([0, 0, 1, 2]))
    return _maybe_inject_edge_case(rng, ids[index], EDGE_CASE_IDS), day


def _generate_stored_invoice(rng: random.Random) -> dict:
    invoice_id, day = _generate_id_and_date(rng, IDS[:320])
    price = rng.randrange(1, 5000) / 100
    quantity = rng.randrange(-1, 12)
    cogs = round(price * quantity, 4)
    amounts = {
        "cogs": cogs,
        "tax": round(cogs * 0.05, 4),
        "total": round(cogs * 1.05, 4),
    }
    amounts |= {
        "gross_margin_percentage": 4.7619,
        "gross_income": amounts["tax"],
        "rating": 7.5,
    }
    return {
        "invoice_id": invoice_id,
        **_generate_text_fields(rng),
        "unit_price": _maybe_inject_edge_case(
            rng, price, [math.nan, 1e-7, 1.5e7], 0.03
        ),
        "quantity": quantity,
        "sale_date": day,
        **{
            name: _maybe_inject_edge_case(rng, amount, AMOUNTS)
            for name, amount in amounts.items()
        },
    }


def _generate_text_fields(rng: random.Random) -> dict:
    return {
        "branch": rng.choice(BRANCHES),
        "city": rng.choice(CITIES),
        "customer_type": rng.choice(["Member", "Normal", None]),
        "gender": rng.choice(["Female", "Male", None]),
        "product_line": rng.choice(LINES),
        "sale_time": rng.choice(TIMES),
        "payment": rng.choice(["Cash", "cash", "", None]),
    }


def _inject_nulls(rng: random.Random, invoice_id: str, **values: object) -> dict:
    fields = {
        name: _maybe_inject_edge_case(rng, value, [None], 0.04)
        for name, value in values.items()
    }
    return {"invoice_id": invoice_id, **fields}


def _generate_sale(rng: random.Random, row: dict) -> dict:
    return _inject_nulls(
        rng,
        row["invoice_id"],
        quantity_sold=row["quantity"],
        total_sale=row["total"],
        payment_method=row["payment"],
        **{
            name: row[name] for name in ("sale_date", "branch", "city", "customer_type")
        },
    )


def _generate_inventory_row(rng: random.Random, row: dict) -> dict:
    return _inject_nulls(
        rng,
        row["invoice_id"],
        stock_quantity=row["quantity"],
        restock_date=row["sale_date"],
        product_name=row["product_line"],
        quantity=row["quantity"],
    )


def _generate_lot(rng: random.Random, lot_id: int) -> dict:
    return _generate_text_fields(rng) | {
        "lot_id": lot_id,
        "received_date": _maybe_inject_edge_case(
            rng, FIRST_DAY + timedelta(rng.randrange(4) * 400), [None]
        ),
        "units": _maybe_inject_edge_case(rng, rng.randrange(-2, 12), [None]),
        "unit_cost": rng.choice(AMOUNTS),
    }


def _generate_offer(rng: random.Random, offer_id: int) -> dict:
    return _generate_text_fields(rng) | {
        "offer_id": offer_id,
        "lead_days": rng.choice([None, -1, 0, 3, 60]),
    }


def _drop_random_invoices(rng: random.Random, rows: list[dict]) -> list[dict]:
    dropped_ids = set(rng.sample(IDS, 70) + rng.sample(EDGE_CASE_IDS, 2))
    return [row for row in rows if row["invoice_id"] not in dropped_ids]


def _generate_raw_invoice(rng: random.Random) -> dict:
    invoice_id, day = _generate_id_and_date(rng, IDS)
    numeric_cols = (
        "unit_price",
        "tax",
        "total",
        "cogs",
        "gross_margin_percentage",
        "gross_income",
    )
    date_text = rng.choice([f"{day.month}/{day.day}/{day.year}", f"{day:%m/%d/%Y}"])
    return {
        "invoice_id": _maybe_inject_edge_case(rng, invoice_id, [None], 0.03),
        **_generate_text_fields(rng),
        **{
            name: _maybe_inject_edge_case(rng, str(rng.randrange(9000) / 100), NUMBERS)
            for name in numeric_cols
        },
        "quantity": _maybe_inject_edge_case(rng, str(rng.randrange(12)), NUMBERS),
        "rating": rng.choice(NUMBERS),
        "date_text": _maybe_inject_edge_case(rng, date_text, DATES),
    }


def _generate_feed(rng: random.Random) -> list[dict]:
    """Generate raw feed rows whose row order, file order and arrival order are independent."""
    rows = [
        _generate_raw_invoice(rng) | {"file_id": rng.randrange(-3, 12)}
        for _ in range(900)
    ]
    rows += [row | {"file_id": 100} for row in rows if row["file_id"] == 2]
    rows += [
        _generate_raw_invoice(rng) | {"file_id": 20, "date_text": "soon"}
        for _ in range(3)
    ]
    row_ids = rng.sample(range(-500, 5000), len(rows))
    for row, row_id in zip(rows, row_ids):
        row["row_id"] = row_id
        row["received_at"] = datetime(2023, 1, 1, 23, 59) + timedelta(
            rng.randrange(20) * 40
        )
    return rows


def _generate_uploads(rng: random.Random) -> list[dict]:
    def build_csv(
        headers: list[str],
        num_records: int,
        max_dropped_fields: int = 0,
        **overrides: str,
    ) -> str:
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        buffer.write(rng.choice(["", "\ufeff", "\ufeff\r\n\n"]))
        writer.writerow(headers)
        for _ in range(num_records):
            raw = _generate_raw_invoice(rng) | overrides
            values_by_header = {
                header: raw[name] for header, name in zip(HEADERS, RAW_COLUMNS)
            }
            fields = [
                values_by_header.pop(header, rng.choice(LINES)) for header in headers
            ]
            writer.writerow(fields[: len(fields) - rng.randint(0, max_dropped_fields)])
            buffer.write(_maybe_inject_edge_case(rng, "", [line_ending]))
        return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))

    standard_headers = list(HEADERS)
    csv_texts = [build_csv(standard_headers, 40) for _ in range(6)]
    csv_texts += [
        build_csv(rng.sample([*standard_headers, "Till", "", "a,b"], 20), 30)
        for _ in range(4)
    ]
    csv_texts += [
        csv_texts[0],
        "",
        "\ufeff",
        "\n\r\n",
        '""\n \n""',
        build_csv(standard_headers, 0),
        build_csv(standard_headers, 20, max_dropped_fields=9),
        build_csv(standard_headers, 5) + "\n" + "x," * 17,
        build_csv(["Quantity", "Unit price", "Date", "Invoice ID"], 10),
        build_csv([*standard_headers, "Date", "Total"], 10),
        build_csv([header.upper() for header in standard_headers], 3),
        build_csv(
            [
                header
                for header in standard_headers
                if header not in ("Date", "Quantity")
            ],
            3,
        ),
        build_csv(standard_headers, 3, date_text="soon"),
        build_csv(standard_headers, 3, date_text="1/2/2024", quantity="-1"),
        "Invoice ID,Date,Unit price,Quantity\nX,bad,1,1\nX,1/2/2024,1,1\n",
        ";".join(standard_headers) + "\nX;A;North\n",
    ]
    received_at = datetime(2024, 1, 1)
    return [
        {
            "upload_id": upload_id,
            "file_name": "till.csv",
            "received_at": received_at,
            "csv_text": body,
        }
        for upload_id, body in zip(rng.sample(range(1000), len(csv_texts)), csv_texts)
    ]
