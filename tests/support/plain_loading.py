"""Plain Python reference for cleaning and loading, one file and one row at a time."""

import csv
import io
import math
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

from tests.support.folders import DataFolder
from tillcast.functions.parsing import MISSING_MARKERS
from tillcast.schemas import (
    CLEAN_COLUMNS,
    DATE,
    HEADERS,
    INVOICE_FIELDS,
    NUMBER,
    RAW_NAME_OF_HEADER,
    TEXT,
    WHOLE,
)

REQUIRED_HEADERS = ["Invoice ID", "Date", "Unit price", "Quantity"]
NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def text(raw: str | None) -> str | None:
    return None if raw in MISSING_MARKERS else raw


def number(raw: str | None) -> float | None:
    is_valid = (
        raw is not None and NUMBER_PATTERN.fullmatch(raw) and math.isfinite(float(raw))
    )
    return float(raw) if is_valid else None


def quantity(raw: str | None) -> int | None:
    if number(raw) is None:
        return None
    value = Decimal(raw)
    return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None


def day(raw: str | None) -> date | None:
    match = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", raw or "")
    if not match or not 1678 <= int(match[3]) <= 2261:
        return None
    try:
        return date(int(match[3]), int(match[1]), int(match[2]))
    except ValueError:
        return None


def typed(raw: dict) -> dict:
    parsers = {TEXT: text, NUMBER: number, WHOLE: quantity, DATE: day}
    return {
        field.name: parsers[field.kind](raw.get(field.raw_name))
        for field in INVOICE_FIELDS
    }


def parse_and_validate_rows(raw_rows: list[dict]) -> list[tuple[str | None, dict]]:
    """Return (rejection reason, parsed row) pairs; the reason is None for valid rows."""
    seen_ids, result = set(), []
    for raw in sorted(raw_rows, key=lambda row: row["row_id"]):
        row, reason = raw | typed(raw), None
        if row["invoice_id"] in seen_ids:
            reason = "repeated"
        elif row["sale_date"] is None:
            reason = "invalid_date"
        elif any(
            row[name] is None or row[name] < 0 for name in ("unit_price", "quantity")
        ):
            reason = "invalid_value"
        seen_ids.add(row["invoice_id"])
        result.append((reason, row | {"invoice_id": row["invoice_id"] or "Unknown"}))
    return result


def clean(raw_rows: list[dict]) -> list[dict]:
    return [row for reason, row in parse_and_validate_rows(raw_rows) if reason is None]


def group_rows_by_file(data: DataFolder) -> list[tuple[int, list[dict]]]:
    rows_by_file = defaultdict(list)
    for row in data.rows("invoice_feed"):
        rows_by_file[row["file_id"]].append(row)
    return sorted(rows_by_file.items())


class ReferenceStore:
    """In-memory store that tracks keys and inserted rows for the three invoice tables."""

    def __init__(self, data: DataFolder):
        date_columns = {
            "products": "sale_date",
            "sales": "sale_date",
            "inventory": "restock_date",
        }
        self.pairs = {
            table: {
                (row["invoice_id"], row[column]) for row in data.rows(f"stored_{table}")
            }
            for table, column in date_columns.items()
        }
        self.ids = {
            table: {pair[0] for pair in pairs} for table, pairs in self.pairs.items()
        }
        self.added = {table: [] for table in date_columns}

    def load(self, cleaned: list[dict]) -> dict[str, list[dict]]:
        new_rows = [
            r
            for r in cleaned
            if (r["invoice_id"], r["sale_date"]) not in self.pairs["sales"]
        ]
        inserted = {table: [] for table in self.added}
        for table, rows in inserted.items():
            for row in new_rows:
                pair = (row["invoice_id"], row["sale_date"])
                key, existing_keys = (
                    (pair, self.pairs) if table == "products" else (pair[0], self.ids)
                )
                if key not in existing_keys[table]:
                    self.pairs[table].add(pair)
                    self.ids[table].add(pair[0])
                    rows.append(row)
            self.added[table] += rows
        return inserted


def build_store_from_backlog(data: DataFolder) -> ReferenceStore:
    store = ReferenceStore(data)
    for _, rows in group_rows_by_file(data):
        store.load(clean(rows))
    return store


def build_store_from_batch(data: DataFolder) -> ReferenceStore:
    store = ReferenceStore(data)
    store.load(clean(data.rows("invoice_feed")))
    return store


def ingest_file_sequence(data: DataFolder) -> list[dict]:
    null_columns = {
        "products": [],
        "sales": ["product_line"],
        "inventory": ["total", "branch"],
    }
    output_columns = (
        "invoice_id",
        "sale_date",
        "quantity",
        "total",
        "branch",
        "product_line",
    )
    return [
        {"file_id": row["file_id"], "target": table}
        | {
            name: None if name in null_columns[table] else row[name]
            for name in output_columns
        }
        for table, rows in build_store_from_backlog(data).added.items()
        for row in rows
    ]


def ingest_summary(data: DataFolder) -> list[dict]:
    store, summaries = ReferenceStore(data), []
    for file_id, rows in group_rows_by_file(data):
        counts = Counter()
        for reason, row in parse_and_validate_rows(rows):
            if (
                reason is None
                and (row["invoice_id"], row["sale_date"]) in store.pairs["sales"]
            ):
                reason = "already_present"
            counts[
                reason or ("inserted" if store.load([row])["sales"] else "known_id")
            ] += 1
        status = "nothing_new" if counts["already_present"] else "rejected"
        outcomes = "repeated invalid_date invalid_value already_present known_id inserted".split()
        summaries.append(
            {"file_id": file_id, "rows_read": len(rows)}
            | {outcome: counts[outcome] for outcome in outcomes}
            | {
                "status": (
                    "loaded" if counts["known_id"] or counts["inserted"] else status
                )
            }
        )
    return summaries


class ParsedUpload:
    """An uploaded file parsed with the standard library `csv` module."""

    def __init__(self, upload_id: int, csv_text: str):
        reader = csv.reader(io.StringIO(csv_text.removeprefix("\ufeff"), newline=""))
        self.upload_id = upload_id
        self.headers, *self.records = [record for record in reader if record] or [[]]
        self.short = sum(len(record) < len(self.headers) for record in self.records)
        self.long = sum(len(record) > len(self.headers) for record in self.records)
        self.missing = [
            header for header in REQUIRED_HEADERS if header not in self.headers
        ]
        self.known = [
            header in HEADERS and header not in self.headers[:index]
            for index, header in enumerate(self.headers)
        ]
        self.raw = (
            []
            if self.long
            else [self._raw(*n) for n in enumerate(self.records, start=1)]
        )
        self.cleaned = [] if self.missing else clean(self.raw)

    def _raw(self, record_no: int, record: list[str]) -> dict:
        cells = list(zip(self.headers, self.known, record))
        extra_fields = [
            f"{h}={value}"
            for h, is_known, value in cells
            if not is_known and text(value)
        ]
        fields = {
            RAW_NAME_OF_HEADER[h]: value for h, is_known, value in cells if is_known
        }
        return {"row_id": record_no, "extra_fields": extra_fields, **fields}

    @property
    def verdict(self) -> str:
        failures = {
            "empty": not self.records,
            "malformed": self.long,
            "missing_columns": self.missing,
            "no_valid_dates": not any(day(row.get("date_text")) for row in self.raw),
            "no_valid_rows": not self.cleaned,
        }
        return next((name for name, failed in failures.items() if failed), "ok")


def parse_uploads(data: DataFolder) -> list[ParsedUpload]:
    csv_texts = {
        row["upload_id"]: row["csv_text"] for row in data.rows("invoice_uploads")
    }
    return [ParsedUpload(*upload) for upload in sorted(csv_texts.items())]


def csv_scan(data: DataFolder) -> list[dict]:
    return [
        {"upload_id": upload.upload_id, "record_no": row["row_id"], **typed(row)}
        for upload in parse_uploads(data)
        for row in upload.raw
    ]


def clean_sales_files(data: DataFolder) -> list[dict]:
    return [
        {"upload_id": upload.upload_id, "record_no": row["row_id"]}
        | {name: row[name] for name in (*CLEAN_COLUMNS, "extra_fields")}
        for upload in parse_uploads(data)
        for row in upload.cleaned
    ]


def file_validation(data: DataFolder) -> list[dict]:
    return [
        {
            "upload_id": upload.upload_id,
            "verdict": upload.verdict,
            "record_count": len(upload.records),
            "short_records": upload.short,
            "long_records": upload.long,
            "missing_columns": upload.missing,
            "clean_rows": len(upload.cleaned),
        }
        for upload in parse_uploads(data)
    ]


def header_drift(data: DataFolder) -> list[dict]:
    ids_by_layout = defaultdict(list)
    for upload in parse_uploads(data):
        ids_by_layout[tuple(zip(upload.headers, upload.known))].append(upload.upload_id)
    column_map = dict(zip(HEADERS, CLEAN_COLUMNS))
    return [
        {
            "first_upload_id": min(upload_ids),
            "last_upload_id": max(upload_ids),
            "file_count": len(upload_ids),
            "headers": [header for header, _ in layout],
            "standard_names": [
                column_map[header] if is_known else header
                for header, is_known in layout
            ],
            "unknown_headers": [header for header, is_known in layout if not is_known],
            "absent_headers": sorted(set(HEADERS) - {header for header, _ in layout}),
        }
        for layout, upload_ids in ids_by_layout.items()
        if layout
    ]


def ingest_uploads(data: DataFolder) -> list[dict]:
    store, summaries = ReferenceStore(data), []
    for upload in parse_uploads(data):
        inserted = store.load(upload.cleaned)
        status = "loaded" if any(inserted.values()) else "nothing_new"
        summaries.append(
            {
                "upload_id": upload.upload_id,
                "status": status if upload.cleaned else "refused",
                "clean_rows": len(upload.cleaned),
                **{f"{table}_added": len(rows) for table, rows in inserted.items()},
                "revenue_added": math.fsum(
                    row["total"] or 0 for row in inserted["sales"]
                ),
            }
        )
    return summaries
