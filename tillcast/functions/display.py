"""Format values and column names for display."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, rpad, when
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType


def format_iso8601(value: Column, data_type: DataType) -> Column:
    """Format a date or timestamp as an ISO 8601 string; return other types unchanged.

    Timestamps include microseconds only when they are non-zero.
    """
    if isinstance(data_type, DateType):
        return value.cast("string")
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        text = replace(value.cast("string"), lit(" "), lit("T"))
        padded = rpad(text, len("2024-01-05T13:08:00.000000"), "0")
        return when(text.contains("."), padded).otherwise(text)
    return value


def display_label(column_name: str) -> str:
    """Return a column's display label: `invoice_id` becomes `Invoice_id`."""
    return column_name.capitalize()
