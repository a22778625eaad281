"""Read and write the store's five tables in a relational database over JDBC."""

import math
import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tillcast.functions.amounts import finite
from tillcast.schemas import DATE, NUMBER, table_schema
from tillcast.sources.scratch import scratch_path

_CONFIG_PREFIX = "spark.tillcast.jdbc"
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `properties` are JDBC options such as `user` and `password`.

    Table names and columns match the store. Most databases reject NaN and infinity, so those are
    stored as null. All id comparisons run in Spark, so the database's collation and padding rules
    never apply. `spark.tillcast.jdbc.connections` sets the number of concurrent read or write
    tasks (default 8).
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    rows_per_insert: int = 5_000_000

    @classmethod
    def configured(cls, spark: SparkSession) -> Self | None:
        """The database that `spark.tillcast.jdbc.url`, `.user` and `.password` name, if any."""
        settings = {
            name: value
            for name in ("url", "user", "password")
            if (value := spark.conf.get(f"{_CONFIG_PREFIX}.{name}", None)) is not None
        }
        return cls(spark, settings.pop("url"), settings) if "url" in settings else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Create an embedded Derby database in scratch space. Only the driver JVM can open it."""
        if re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
            db_uri = urlparse(scratch_path(spark, "database"))
            if db_uri.scheme in ("", "file"):
                spark._jvm.System.setProperty(
                    "derby.stream.error.file", f"{db_uri.path}.log"
                )
                return cls(spark, f"jdbc:derby:{db_uri.path};create=true")
        raise RuntimeError(
            "Executors cannot share an embedded database; give a JDBC address."
        )

    @property
    def connections(self) -> int:
        """The number of concurrent read or write tasks."""
        return int(self.spark.conf.get(f"{_CONFIG_PREFIX}.connections", "8"))

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or overwrite a table with the rows of `df`."""
        self._create(table, _sanitize_for_jdbc(table, df))

    def append(self, table: str, df: DataFrame) -> None:
        """Insert invoices in batches of about `rows_per_insert` rows. Each batch is atomic.

        A batch is written to a staging table in parallel, then copied over in a single statement.
        """
        df = _sanitize_for_jdbc(table, df)
        columns = ", ".join(map(self._quoted, df.columns))
        num_batches = math.ceil(df.count() / self.rows_per_insert)
        for batch in range(num_batches):
            staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
            self._create(
                staging_table,
                df.filter(pmod(xxhash64("invoice_id"), lit(num_batches)) == batch),
            )
            try:
                self._execute(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                )
            finally:
                self._execute(f"DROP TABLE {staging_table}")

    def read(self, table: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on its date column."""
        schema = table_schema(table)
        [date_column] = [column.name for column in schema if column.dataType == DATE]
        quoted = self._quoted(date_column)
        min_date, max_date = self._ask(
            f"SELECT MIN({quoted}) AS low, MAX({quoted}) AS high FROM {table}"
        )
        reader = self._reader().option("dbtable", table)
        if min_date is not None:
            reader = reader.options(
                partitionColumn=date_column,
                lowerBound=min_date.isoformat(),
                upperBound=max_date.isoformat(),
                numPartitions=self.connections,
            )
        return reader.load().to(schema)

    def _create(self, table: str, df: DataFrame) -> None:
        """Overwrite a table, retrying if the written row count does not match.

        Tasks commit independently, so one that fails just after its commit inserts duplicates
        when Spark reruns it.
        """
        expected_count = df.count()
        writer = df.repartition(self.connections).write
        for _attempt in range(_MAX_WRITE_ATTEMPTS):
            writer.jdbc(
                self.url, table, "overwrite", {"batchsize": "10000", **self.properties}
            )
            if (
                self._ask(f"SELECT COUNT(*) AS row_count FROM {table}")[0]
                == expected_count
            ):
                return
        raise RuntimeError(f"Could not write exactly {expected_count} rows to {table}.")

    def _reader(self) -> DataFrameReader:
        # Disable predicate pushdown so that filters use Spark's exact string comparison.
        options = {"url": self.url, "fetchsize": "10000", "pushDownPredicate": "false"}
        return self.spark.read.format("jdbc").options(
            **(options | dict(self.properties))
        )

    def _ask(self, query: str) -> Row:
        return self._reader().option("query", query).load().first()

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)


def _sanitize_for_jdbc(table: str, df: DataFrame) -> DataFrame:
    return df.select(
        *[
            (
                finite(column.name).alias(column.name)
                if column.dataType == NUMBER
                else column.name
            )
            for column in table_schema(table)
        ]
    )
