"""Invoice field definitions and schemas for the store's tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillcast.errors import UnknownTableError

TEXT = StringType()
NUMBER = DoubleType()
WHOLE = LongType()
DATE = DateType()


class InvoiceField(NamedTuple):
    """An invoice field's CSV header, cleaned column name and data type."""

    header: str
    name: str
    kind: DataType

    @property
    def raw_name(self) -> str:
        """The name of the string column that holds the field before parsing."""
        return "date_text" if self.kind == DATE else self.name


# The columns of a point-of-sale invoice file, in file order.
INVOICE_FIELDS = (
    InvoiceField("Invoice ID", "invoice_id", TEXT),
    InvoiceField("Branch", "branch", TEXT),
    InvoiceField("City", "city", TEXT),
    InvoiceField("Customer type", "customer_type", TEXT),
    InvoiceField("Gender", "gender", TEXT),
    InvoiceField("Product line", "product_line", TEXT),
    InvoiceField("Unit price", "unit_price", NUMBER),
    InvoiceField("Quantity", "quantity", WHOLE),
    InvoiceField("Tax 5%", "tax", NUMBER),
    InvoiceField("Total", "total", NUMBER),
    InvoiceField("Date", "sale_date", DATE),
    InvoiceField("Time", "sale_time", TEXT),
    InvoiceField("Payment", "payment", TEXT),
    InvoiceField("cogs", "cogs", NUMBER),
    InvoiceField("gross margin percentage", "gross_margin_percentage", NUMBER),
    InvoiceField("gross income", "gross_income", NUMBER),
    InvoiceField("Rating", "rating", NUMBER),
)

HEADERS = tuple(field.header for field in INVOICE_FIELDS)
RAW_COLUMNS = tuple(field.raw_name for field in INVOICE_FIELDS)
CLEAN_COLUMNS = tuple(field.name for field in INVOICE_FIELDS)
RAW_NAME_OF_HEADER = dict(zip(HEADERS, RAW_COLUMNS))

# Cleaning needs these columns to validate a row.
REQUIRED_HEADERS = ("Invoice ID", "Date", "Unit price", "Quantity")

# Placeholder for a missing invoice id.
UNKNOWN_ID = "Unknown"


def schema_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


FEED_SCHEMA = schema_of(
    row_id=WHOLE,
    file_id=WHOLE,
    received_at=TimestampNTZType(),
    **dict.fromkeys(RAW_COLUMNS, TEXT),
)

UPLOADS_SCHEMA = schema_of(
    upload_id=WHOLE, file_name=TEXT, received_at=TimestampNTZType(), csv_text=TEXT
)

LOTS_SCHEMA = schema_of(
    lot_id=WHOLE,
    branch=TEXT,
    product_line=TEXT,
    received_date=DATE,
    units=WHOLE,
    unit_cost=NUMBER,
)

OFFERS_SCHEMA = schema_of(
    offer_id=WHOLE,
    branch=TEXT,
    product_line=TEXT,
    supplier=TEXT,
    lead_days=IntegerType(),
)

# The published tables. `products` holds cleaned invoices rather than a catalogue, and
# `inventory` records units sold on the sale date rather than stock on hand.
TABLE_SCHEMAS = {
    "products": schema_of(**{field.name: field.kind for field in INVOICE_FIELDS}),
    "sales": schema_of(
        invoice_id=TEXT,
        sale_date=DATE,
        quantity_sold=WHOLE,
        total_sale=NUMBER,
        branch=TEXT,
        payment_method=TEXT,
        city=TEXT,
        customer_type=TEXT,
    ),
    "inventory": schema_of(
        invoice_id=TEXT,
        stock_quantity=WHOLE,
        restock_date=DATE,
        product_name=TEXT,
        quantity=WHOLE,
    ),
    "forecast_sales": schema_of(forecast_month=DATE, forecast_sales_next_month=NUMBER),
    "forecast_inventory": schema_of(
        product_name=TEXT, forecast_month=DATE, forecast_inventory=NUMBER
    ),
}

# The tables populated by a load.
INVOICE_TABLES = ("products", "sales", "inventory")

# Maps renamed columns in `sales` and `inventory` to their cleaned source fields.
SOURCE_FIELDS = {
    "quantity_sold": "quantity",
    "total_sale": "total",
    "payment_method": "payment",
    "stock_quantity": "quantity",
    "restock_date": "sale_date",
    "product_name": "product_line",
}


def table_schema(name: str) -> StructType:
    """Return a published table's schema. Unknown names raise, so `name` may be user input."""
    if name not in TABLE_SCHEMAS:
        raise UnknownTableError(
            f"Unknown table {name!r}; choose from {list(TABLE_SCHEMAS)}."
        )
    return TABLE_SCHEMAS[name]
