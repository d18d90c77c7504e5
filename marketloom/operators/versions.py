"""Deduplication of restated rows to their latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.skew import with_group_totals


def latest_rows(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest `version` for each key, even if its values are null.

    Uses an aggregation rather than a window, so keys with many versions are partially aggregated
    before the shuffle.
    """
    latest_values = [
        F.max_by(name, version).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_values)


def latest_sets(
    rows: DataFrame, keys: Sequence[str], version: str, member: str
) -> DataFrame:
    """Return all rows with the highest `version` for each key.

    A null version is older than any other. The `member` column distinguishes rows within a version.
    """
    with_max_version = with_group_totals(
        rows, keys, [F.max(version).alias("_latest")], [member, version]
    )
    return with_max_version.filter(F.col(version).eqNullSafe(F.col("_latest"))).select(
        *rows.columns
    )
