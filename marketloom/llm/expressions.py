"""Column expression helpers for operators that use only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def array_literal(values: list, data_type: DataType | str) -> Column:
    """Convert a nested list to a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, no matter how often `body` and its lambdas reference it."""
    return F.transform(F.array(value), body)[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an array using an O(n log n) Hillis-Steele scan."""

    def add_shifted(totals: Column, exponent: Column) -> Column:
        offset = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            totals, lambda x, i: x + F.zeroifnull(F.get(totals, i - offset))
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(exponents, values, add_shifted)

    return let(numbers, scan)
