"""Parse raw invoice strings into typed values. Unparseable input becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from tillcast.functions.amounts import finite
from tillcast.functions.columns import column_function
from tillcast.schemas import DATE, NUMBER, TEXT, WHOLE, InvoiceField

# Placeholders that spreadsheets and point-of-sale systems write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Years fully within the nanosecond timestamp range, so downstream tools accept every date.
FIRST_YEAR, LAST_YEAR = "1678", "2261"

# Spark's casts also accept strings such as "1d", "0x1p3" or "2024", so validate the format first.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?=\.?[0-9])[0-9]*+\.?+[0-9]*+(?:[eE][+-]?[0-9]++)?+ *+\z"
)
_MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_YEAR_MONTH_DAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_OF_DAY_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"


@column_function
def read_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is a missing-value marker."""
    return when(~text.isin(*MISSING_MARKERS), text)


@column_function
def read_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point, exponent and surrounding spaces."""
    return when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


@column_function
def read_quantity(text: Column) -> Column:
    """Parse a 64-bit integer: "3.0" and "3e2" are valid, "2.5" is not."""
    # Few quantities need the slow path. Wrapping it in a lambda keeps it out of the generated code,
    # which would otherwise grow too large for the JVM to compile when all fields are parsed at once.
    slow_path = transform(array(text), _parse_whole_number)[0]
    fast_path = when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
    return fast_path.when(text.rlike(_NUMBER_PATTERN), slow_path)


def _parse_whole_number(numeral: Column) -> Column:
    rounded = trim(numeral).try_cast("decimal(38, 0)").try_cast("bigint")
    digits = _significant_digits(numeral)
    # The range check guards the decimal cast against extreme exponents. Rounding then changes the
    # significant digits of any non-integer, however small its fractional part.
    in_range = F.abs(numeral.try_cast("double")).between(1.0, 1e19)
    is_integer = digits == _significant_digits(rounded.cast("string"))
    return when(digits == "", 0).when(in_range & is_integer, rounded)


def _significant_digits(numeral: Column) -> Column:
    return btrim(regexp_replace(numeral, "[eE].*|[^0-9]", ""), lit("0"))


@column_function
def read_date(text: Column) -> Column:
    """Parse a valid month/day/year date, such as 1/5/2024 or 01/05/2024."""
    year = substring(text, -4, 4)
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    parsed_date = concat_ws("-", year, month_day).try_cast("date")
    return when(
        text.rlike(_MONTH_DAY_YEAR_PATTERN) & year.between(FIRST_YEAR, LAST_YEAR),
        parsed_date,
    )


@column_function
def read_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, such as 2024-01-05."""
    in_range = substring(text, 1, 4).between(FIRST_YEAR, LAST_YEAR)
    return when(text.rlike(_YEAR_MONTH_DAY_PATTERN) & in_range, text.try_cast("date"))


@column_function
def lenient_date(text: Column) -> Column:
    """Parse a date in either month/day/year or ISO format."""
    return coalesce(read_date(text), read_iso_date(text))


@column_function
def strict_date(text: Column) -> Column:
    """Parse like `lenient_date`, but fail the job on text that is neither missing nor a date."""
    parse_error = raise_error(concat(lit("Not a date: "), text))
    return when(read_text(text).isNotNull(), coalesce(lenient_date(text), parse_error))


@column_function
def read_hour(text: Column) -> Column:
    """Extract the hour from a 24-hour time such as 9:05 or 21:05:30."""
    return regexp_extract(text, _TIME_OF_DAY_PATTERN, 1).try_cast("int")


_READERS = {TEXT: read_text, NUMBER: read_number, WHOLE: read_quantity, DATE: read_date}


def read_field(field: InvoiceField) -> Column:
    """Parse the field's raw column as its declared type and alias it to its cleaned name."""
    return _READERS[field.kind](field.raw_name).alias(field.name)
