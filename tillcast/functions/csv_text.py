"""Parse CSV text into records and fields, and map columns by header.

Records end with LF or CRLF. A field that begins with a quote may contain commas, line breaks and
doubled quotes; a quote anywhere else is a literal. A byte order mark and empty lines are skipped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_remove,
    concat,
    expr,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from tillcast.functions.columns import column_function
from tillcast.functions.parsing import read_text
from tillcast.schemas import HEADERS, RAW_COLUMNS

# Possessive quantifiers avoid backtracking and stack growth, regardless of input length.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:\A\uFEFF)?+(?:\r?\n)*+((?:[^"\r\n]++|(?<![^,\n\uFEFF]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))*+)'
_FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


@column_function
def headers_of(text: Column) -> Column:
    """Return the fields of the file's first record, or an empty array if it has no records."""
    header_record = array_remove(array(regexp_extract(text, _RECORD_PATTERN, 1)), "")
    return flatten(transform(header_record, fields_of))


@column_function
def records_of(text: Column) -> Column:
    """Return the records after the header as unparsed strings."""
    records = array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN)), "")
    return F.filter(records, lambda _, index: index > 0)


@column_function
def ends_in_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


@column_function
def fields_of(record: Column) -> Column:
    """Split a record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA_PATTERN)
    )
    unquoted_fields = when(record.contains('"'), transform(raw_fields, unquote))
    return unquoted_fields.otherwise(split(record, ","))


@column_function
def field_counts(records: Column) -> Column:
    """Count the fields of each record in an array."""

    def strip_quoted_fields(record: Column) -> Column:
        stripped = regexp_replace(record, rf"(?<![^,]){_QUOTED_FIELD_PATTERN}", "")
        return when(record.contains('"'), stripped).otherwise(record)

    def count_fields(stripped: Column) -> Column:
        return octet_length(stripped) - octet_length(replace(stripped, lit(","))) + 1

    return transform(transform(records, strip_quoted_fields), count_fields)


@column_function
def field_positions(headers: Column) -> Column:
    """Return the 0-based position of each invoice field's first matching header, or -1 if missing."""
    expected_headers = lit(list(HEADERS))
    return transform(
        expected_headers, lambda header: array_position(headers, header).cast("int") - 1
    )


@column_function
def unknown_positions(headers: Column) -> Column:
    """Return the 0-based positions of headers that are not mapped to an invoice field."""
    return array_except(
        transform(headers, lambda _, index: index), field_positions(headers)
    )


@column_function
def absent_headers(headers: Column, wanted: tuple[str, ...]) -> Column:
    """Return the `wanted` headers missing from the file, in the order given."""
    return array_except(lit(list(wanted)), headers)


def build_header_mapping() -> dict[str, Column]:
    """Build the position columns for `map_fields_to_columns`, once per file from its `headers`."""
    return {
        "positions": field_positions("headers"),
        "extra_positions": unknown_positions("headers"),
    }


def map_fields_to_columns() -> list[Column]:
    """Map `fields` to raw columns, collecting unmapped ones in `extra_fields` as 'header=value'."""

    def format_extra_field(index: Column) -> Column:
        return concat(get("headers", index), lit("="), read_text(get("fields", index)))

    return [
        *[
            expr(f"get(fields, positions[{i}]) AS {name}")
            for i, name in enumerate(RAW_COLUMNS)
        ],
        array_compact(transform("extra_positions", format_extra_field)).alias(
            "extra_fields"
        ),
    ]
