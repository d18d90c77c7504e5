"""Price bars: resampling trades, deduplicating stored versions and upserting downloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.cleaning import is_price, valid_price_or_null
from marketloom.operators.ordering import row_index
from marketloom.operators.versions import latest_rows
from marketloom.periods import BAR_DATE_RANGE, DateRange

BAR_KEY = ("asset_id", "bar_date")
PRICE_COLUMNS = ("open_px", "high_px", "low_px", "close_px", "adj_close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
INTERVALS = ("day", "week", "month", "quarter", "year")


def get_latest_bars(stored_bars: DataFrame) -> DataFrame:
    """Return the latest version of every stored bar, with invalid prices set to null."""
    cleaned = stored_bars.withColumns(
        {name: valid_price_or_null(name) for name in PRICE_COLUMNS}
    )
    return latest_rows(cleaned, BAR_KEY, "bar_id").select(*BAR_KEY, *BAR_VALUE_COLUMNS)


def get_latest_closes(
    stored_bars: DataFrame,
    date_range: DateRange = BAR_DATE_RANGE,
    asset_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the latest `adj_close` per asset and date in `date_range`, optionally filtered by asset.

    `is_complete` indicates whether that version has a volume and five valid prices. Both filters
    are pushed down to the scan, and `adj_close` and `is_complete` are the only value columns
    shuffled. Supports streaming input.
    """
    filtered = stored_bars.filter(date_range.covers("bar_date"))
    if asset_ids is not None:
        filtered = filtered.filter(F.col("asset_id").isin(list(asset_ids)))
    is_complete = " AND ".join(["volume IS NOT NULL", *map(is_price, PRICE_COLUMNS)])
    versions = filtered.select(
        *BAR_KEY,
        "bar_id",
        valid_price_or_null("adj_close").alias("adj_close"),
        F.expr(f"({is_complete}) IS TRUE AS is_complete"),
    )
    return latest_rows(versions, BAR_KEY, "bar_id").drop("bar_id")


def with_bar_position(bars: DataFrame) -> DataFrame:
    """Add `pos`, the zero-based row number of each bar within its asset, ordered by date."""
    return bars.withColumn("pos", row_index(["asset_id"], "bar_date"))


def resample_ticks(ticks: DataFrame, interval: str = "month") -> DataFrame:
    """Aggregate trades into OHLCV bars, dated at the start of each period.

    Duplicate ticks and ticks without a valid price are dropped, and weeks start on Monday.
    Deduplication is keyed on `tick_id` and bars are partially aggregated before the shuffle, so a
    heavily traded asset does not skew a single task. Supports streaming input.
    """
    trades = (
        ticks.filter(is_price("price"))
        .select("tick_id", "asset_id", "tick_ts", "price", "quantity")
        .dropDuplicates(["tick_id"])
    )
    sort_key = F.struct("tick_ts", "tick_id")
    return trades.groupBy("asset_id", _period_start(interval).alias("bar_date")).agg(
        F.min_by("price", sort_key).alias("open_px"),
        F.max("price").alias("high_px"),
        F.min("price").alias("low_px"),
        F.max_by("price", sort_key).alias("close_px"),
        F.sum(F.coalesce("quantity", F.lit(0))).alias("volume"),
        F.count("*").alias("n_ticks"),
    )


def merge_bars(stored_bars: DataFrame, downloaded_bars: DataFrame) -> DataFrame:
    """Upsert downloaded bars into stored bars; `origin` is ``kept``, ``added`` or ``replaced``.

    Both inputs must be unique by asset and date. A downloaded bar overwrites the entire stored
    bar, even where its values are null.
    """
    existing = stored_bars.select(*BAR_KEY, F.struct(*BAR_VALUE_COLUMNS).alias("old"))
    updates = downloaded_bars.select(
        *BAR_KEY, F.struct(*BAR_VALUE_COLUMNS).alias("new")
    )
    origin = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "added")
        .otherwise("replaced")
    )
    merged = existing.join(updates, list(BAR_KEY), "full").withColumn(
        "bar", F.coalesce("new", "old")
    )
    return merged.select(*BAR_KEY, "bar.*", origin.alias("origin"))


def _period_start(interval: str) -> Column:
    if interval not in INTERVALS:
        raise ValueError(f"interval must be one of {INTERVALS}, not {interval!r}")
    tick_date = F.col("tick_ts").cast("date")
    return tick_date if interval == "day" else F.trunc(tick_date, interval)
