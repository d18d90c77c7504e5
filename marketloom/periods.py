"""Date ranges and rebalance schedules, with the defaults of the standard study."""

from __future__ import annotations

import calendar
import itertools
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS_PER_YEAR = 12


def date_literal(day: date) -> Column:
    """Return `day` as a date literal that is correct for any session time zone and any year."""
    return F.expr(f"DATE '{day.isoformat()}'")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `start` to `end`. An omitted bound leaves that side unbounded."""

    start: date = date.min
    end: date = date.max

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the span starts on {self.start}, after its end on {self.end}"
            )

    @property
    def days(self) -> int:
        """The number of days in the range, an upper bound on the row count of a daily table over it."""
        return (self.end - self.start).days + 1

    def covers(self, column: str) -> Column:
        """Return a predicate for whether a date column is in the range; null dates do not match."""
        return F.expr(
            f"`{column}` >= DATE '{self.start}' AND `{column}` <= DATE '{self.end}'"
        )


@dataclass(frozen=True)
class RebalanceSchedule:
    """Rebalance dates every `step_months` from `start` through `end`.

    Each date has a lookback window that starts on the first day of the same month,
    `lookback_years` earlier.
    """

    start: date = date(2014, 10, 31)
    end: date = date(2024, 10, 31)
    step_months: int = 6
    lookback_years: int = 5

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the schedule starts on {self.start}, after its end on {self.end}"
            )
        if self.step_months < 1 or self.lookback_years < 1:
            raise ValueError("step_months and lookback_years must be positive")

    def dates(self) -> list[date]:
        """List the rebalance dates. A schedule that starts on a month end stays on month ends."""
        candidates = (
            self._months_on(months) for months in itertools.count(0, self.step_months)
        )
        return list(itertools.takewhile(lambda day: day <= self.end, candidates))

    @property
    def step_years(self) -> float:
        """The interval between rebalance dates, in years."""
        return self.step_months / MONTHS_PER_YEAR

    @property
    def price_span(self) -> DateRange:
        """The price date range for all lookback windows, plus one prior month for the first return.

        It starts no later than `ALLOCATION_DATE_RANGE`, so a return across a gap in the prices is
        the same for all schedules within that range.
        """
        prior_month_start = (self.windows()[0][0] - timedelta(days=1)).replace(day=1)
        return DateRange(min(prior_month_start, ALLOCATION_DATE_RANGE.start), self.end)

    def windows(self) -> list[tuple[date, date]]:
        """List each lookback window as a (start date, rebalance date) pair."""
        return [
            (date(day.year - self.lookback_years, day.month, 1), day)
            for day in self.dates()
        ]

    def _months_on(self, months: int) -> date:
        years, month_index = divmod(self.start.month - 1 + months, MONTHS_PER_YEAR)
        month_start = date(self.start.year + years, month_index + 1, 1)
        if self.start.day == _days_in_month(self.start):
            return month_start.replace(day=_days_in_month(month_start))
        return month_start.replace(day=min(self.start.day, _days_in_month(month_start)))


def sample_start(rebalance_date: Column | str, lookback_years: int) -> Column:
    """Return the first day of a rebalance date's lookback window."""
    return F.trunc(
        F.add_months(rebalance_date, -MONTHS_PER_YEAR * lookback_years), "month"
    )


def _days_in_month(day: date) -> int:
    return calendar.monthrange(day.year, day.month)[1]


# Default periods of the standard study; every job accepts overrides as arguments.
BAR_DATE_RANGE = DateRange(date(1995, 12, 31), date(2024, 11, 29))
RATE_DATE_RANGE = DateRange(date(1995, 12, 31), date(2024, 10, 31))
SCREEN_DATE_RANGE = DateRange(date(2014, 9, 1), date(2024, 10, 31))
ALLOCATION_DATE_RANGE = DateRange(date(2009, 9, 1), date(2024, 10, 31))
HALF_YEARLY_SCHEDULE = RebalanceSchedule()
LATEST_REBALANCE_SCHEDULE = RebalanceSchedule(start=date(2024, 10, 31))
