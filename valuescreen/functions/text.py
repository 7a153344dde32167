"""Strict parsers for user input and display strings. Invalid input yields null, never an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuescreen.functions.numbers import finite_or_null

# A cast alone would also accept NaN, Infinity, hexadecimal, a type suffix or a partial date.
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_YEAR_PATTERN = r"\A[0-9]{4}\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The snapshot provider's placeholder for a missing value.
MISSING_VALUE_MARKER = "-"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_displayed_number(text: Column) -> Column:
    """Parse a formatted ratio such as ``0.35``, treating the missing value marker as 0."""
    return F.when(text == MISSING_VALUE_MARKER, 0.0).otherwise(parse_number(text))


def parse_displayed_percent(text: Column) -> Column:
    """Parse a formatted percentage such as ``12.5%``, treating the missing value marker as 0."""
    number_text = F.regexp_replace(text, r"%\z", "")
    return F.when(text == MISSING_VALUE_MARKER, 0.0).otherwise(
        parse_number(number_text)
    )


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four digits as an integer."""
    return F.when(text.rlike(_YEAR_PATTERN), text.try_cast("int"))


def leading_year(text: Column) -> Column:
    """Parse the year prefix of a date string, ignoring the rest."""
    return parse_year(F.substring(text, 1, 4))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def leading_date(text: Column) -> Column:
    """Parse the date prefix of a timestamp string as a local date, ignoring any UTC offset."""
    return parse_date(F.substring(text, 1, 10))


def split_tickers(text: Column) -> Column:
    """Split a comma-separated list into trimmed, distinct, non-empty tickers."""
    tokens = F.transform(F.split(text, ","), lambda token: F.trim(token))
    return F.array_distinct(F.array_remove(tokens, ""))


def concat_true_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names of all true conditions with commas, in order; empty string if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
