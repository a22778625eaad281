"""Restore store tables from their CSV exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, get, lit, nullif, when
from pyspark.sql.types import StructField

from tillcast.errors import InvalidDatesError, UnusableInputError
from tillcast.functions import parsing
from tillcast.schemas import DATE, NUMBER, TEXT, WHOLE
from tillcast.sources.csv_records import read_file_lines, split_files
from tillcast.sources.store import Store

_PARSERS = {
    TEXT: lambda text: nullif(text, lit("")),
    NUMBER: parsing.read_number,
    WHOLE: parsing.read_quantity,
    DATE: parsing.strict_date,
}


def import_download(store: Store, table_name: str, path: str) -> int:
    """Overwrite a table from a CSV export with a header row and return the row count.

    Strings are imported verbatim and duplicates are kept. Empty fields, missing dates and
    unparseable numbers become null. The import fails and leaves the table unchanged if a column is
    missing, a record is malformed, or any date is neither ISO nor month/day/year.
    """
    table = store.table(table_name)
    with split_files(
        read_file_lines(store.spark.read, path), table.schema.names
    ) as csv_files:
        if missing := csv_files.files.metrics["lacking"]:
            raise UnusableInputError(
                f"{missing[0]} lacks the columns {list(missing[1])}."
            )
        raw_df = csv_files.records().select("fault", *map(_extract_field, table.schema))

        [date_col] = [column.name for column in table.schema if column.dataType == DATE]
        invalid_date = when(
            parsing.lenient_date(date_col).isNull(), parsing.read_text(date_col)
        )
        row_count, malformed_count, invalid_date_count, invalid_date_sample = (
            raw_df.agg(
                count("*"), count("fault"), count(invalid_date), F.min(invalid_date)
            ).first()
        )
        if invalid_date_count:
            raise InvalidDatesError(row_count, invalid_date_count, invalid_date_sample)
        if malformed_count:
            raise UnusableInputError(
                f"{malformed_count} of {row_count} records in {path} are malformed."
            )

        typed_cols = [
            _PARSERS[c.dataType](col(c.name)).alias(c.name) for c in table.schema
        ]
        table.replace(raw_df.select(*typed_cols))
    return row_count


def _extract_field(column: StructField) -> Column:
    position = array_position("headers", column.name).cast("int") - 1
    return get("fields", position).alias(column.name)
