"""Sample data and builders for small test inputs. All invoices are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.schemas import FEED_SCHEMA, HEADERS, INVOICE_TABLES, TABLE_SCHEMAS
from tillcast.sources.store import Store

CSV_HEADER = ",".join(HEADERS) + "\n"

# Synthetic data with deliberate errors: duplicates, missing ids, invalid dates and negative values.
SAMPLE_CSV = CSV_HEADER + """\
I-01,A,North,Member,Female,Food,10,2,1,21,1/5/2019,13:08,Cash,20,4.7619,1,9.1
I-01,A,North,Member,Female,Food,10,9,4.5,94.5,1/6/2019,13:09,Cash,90,4.7619,4.5,9.0
I-02,B,South,Normal,Male,"Home, garden",20,1,1,21,01/05/2019,10:29,Card,20,4.7619,1,7.0
I-03,A,North,Normal,Male,Food,10,1,0.5,10.5,2/30/2019,11:00,Cash,10,4.7619,0.5,6.0
I-03,A,North,Normal,Male,Food,10,1,0.5,10.5,2/28/2019,11:00,Cash,10,4.7619,0.5,6.0
I-04,B,South,Member,Female,Food,10,1,0.5,10.5,2019-01-05,12:00,Card,10,4.7619,0.5,8.0
,A,North,Normal,Female,Food,10,4,2,42,1/7/2019,14:00,Cash,40,4.7619,2,5.5
NA,B,South,Normal,Male,Food,10,5,2.5,52.5,1/8/2019,15:00,Cash,50,4.7619,2.5,5.0
I-05,A,North,Member,Male,Food,-10,1,-0.5,-10.5,1/8/2019,16:00,Card,-10,4.7619,-0.5,4.0
I-06,A,North,Member,Male,Food,10,-1,-0.5,-10.5,1/8/2019,16:30,Card,-10,4.7619,-0.5,4.0
I-07,B,South,Normal,Female,Food,NaN,1,0.5,10.5,1/8/2019,17:00,Cash,10,4.7619,0.5,7.5
I-08,B,South,Normal,Female,Toys,0,0,0,0,1/8/2019,18:00,Cash,0,4.7619,0,8.5
I-09,B,South,Member,Male,Toys,5,2,0.5,,1/9/2019,19:00,Card,10,4.7619,0.5,
"""

# A Monday.
START_DATE = date(2019, 1, 7)


def make_csv_line(invoice_id: str, date_text: str, quantity: int = 1) -> str:
    return f"{invoice_id},A,North,,,Food,10,{quantity},,{quantity * 10.5},{date_text},,,,,,\n"


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def create_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling omitted columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return create_df(spark, TABLE_SCHEMAS[name], rows)


def create_feed_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a raw feed with sequential row ids, merging each row over valid defaults."""
    defaults = {
        "file_id": 1,
        "received_at": datetime(2019, 1, 8),
        "date_text": "1/7/2019",
    }
    defaults |= {
        "branch": "A",
        "product_line": "Food",
        "unit_price": "2",
        "quantity": "1",
    }
    feed_rows = [
        defaults | {"row_id": n, "total": "2.1"} | row for n, row in enumerate(rows)
    ]
    return create_df(spark, FEED_SCHEMA, feed_rows)


def create_sales_df(spark: SparkSession, totals: list, every: int = 1) -> DataFrame:
    """Create one sales row per total, spaced `every` days apart."""
    rows = [
        {
            "invoice_id": f"I-{n}",
            "sale_date": START_DATE + timedelta(n * every),
            "total_sale": total,
        }
        for n, total in enumerate(totals)
    ]
    return table(spark, "sales", [row | {"branch": "A"} for row in rows])


def create_inventory_df(
    spark: SparkSession, every: int = 1, **units_by_product: list
) -> DataFrame:
    """Create inventory rows for each product, spaced `every` days apart; None skips that date."""
    rows = [
        {"invoice_id": f"I-{n}", "product_name": name, "stock_quantity": value}
        | {"restock_date": START_DATE + timedelta(n * every)}
        for name, values in units_by_product.items()
        for n, value in enumerate(values)
        if value is not None
    ]
    return table(spark, "inventory", rows)


def counts(store: Store) -> list[int]:
    """Return the row counts of the products, sales and inventory tables."""
    return [store.read(name).count() for name in INVOICE_TABLES]


def list_paths_recursively(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))
