"""Expressions that convert invalid values to null, so that one bad value never fails a job.

Each function accepts a column name or any other SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = "-?[0-9]+(?:[.][0-9]+)?"
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def finite_or_null(number: str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.expr(f"if(abs({number}) < double('infinity'), {number}, NULL)")


def valid_price_or_null(number: str) -> Column:
    """Return the price if it is finite and positive, otherwise null."""
    return F.expr(f"if({is_price(number)}, {number}, NULL)")


def is_price(number: str) -> str:
    """Return a SQL predicate that checks whether a price is finite and positive."""
    return f"({number} > 0 AND {number} < double('infinity'))"


def full_match_sql(text: str, pattern: str) -> str:
    """Return a SQL predicate for a full regex match. Unlike ``$``, rejects a trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def parse_decimal(text: str) -> Column:
    """Parse a decimal such as ``-4.25``. Padded values, ``NaN``, ``4,25`` and ``1e3`` give null."""
    return F.when(
        F.expr(full_match_sql(text, DECIMAL_PATTERN)),
        finite_or_null(f"try_cast({text} AS double)"),
    )


def parse_iso_date(text: str) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null unless it is a valid calendar date."""
    return F.expr(
        f"if({full_match_sql(text, ISO_DATE_PATTERN)}, try_cast({text} AS date), NULL)"
    )
