"""Expressions that validate rows and text values against a table schema."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import isnull, length, lit, when

from tillwise.schema import COUNT, DATE, ID, PRICE, TEXT, Field, Table

# Expected export format for each type. Spark's casts alone would also accept padding, exponents,
# extra decimals and partial dates.
_TYPE_PATTERNS = {
    ID: r"-?[0-9]+",
    COUNT: r"-?[0-9]+",
    PRICE: r"-?[0-9]{1,8}(?:\.[0-9]{1,2})?",
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Error code reported for an invalid value of each column type.
ERROR_CODES = {
    ID: "bad_integer",
    COUNT: "bad_integer",
    PRICE: "bad_decimal",
    DATE: "bad_date",
    TEXT: "too_long",
}


def try_cast_field(text: Column, field: Field) -> Column:
    """Cast ``text`` to the field's type, or return null if it is invalid for the field."""
    if field.data_type == TEXT:
        return when(length(text) <= field.max_length, text)
    matches_format = text.rlike(rf"\A{_TYPE_PATTERNS[field.data_type]}\z")
    return when(matches_format, text.try_cast(field.data_type))


def has_null(table: Table) -> Column:
    """Check whether any column of ``table`` is null in the row."""
    return reduce(or_, map(isnull, table.columns))


def count_overlong_values(table: Table) -> Column:
    """Count the values in the row that exceed their column's maximum length."""
    flags = [
        when(length(name) > max_length, 1).otherwise(0)
        for name, max_length in table.max_lengths.items()
    ]
    return sum(flags, lit(0))
