"""Read and write Parquet test datasets without Spark."""

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast import schemas

SCHEMAS = {
    "invoice_feed": schemas.FEED_SCHEMA,
    "invoice_uploads": schemas.UPLOADS_SCHEMA,
    "stock_on_hand": schemas.LOTS_SCHEMA,
    "supplier_lead_times": schemas.OFFERS_SCHEMA,
    **{
        f"stored_{name}": schemas.TABLE_SCHEMAS[name] for name in schemas.INVOICE_TABLES
    },
}


@dataclass(frozen=True)
class DataFolder:
    folder: Path

    @property
    def path(self) -> str:
        return str(self.folder)

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            result = connection.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def write_dataset(folder: Path, tables: Mapping[str, list[dict]]) -> DataFolder:
    """Write one Parquet file per table; omitted tables are written empty."""
    for table, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(table, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    return DataFolder(folder)
