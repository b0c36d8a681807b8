"""Date range filter shared by listings, statistics and partial backfills."""

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from moodmill.functions.times import DAY_PATTERN


def _parse_date(date_str: str | None) -> date | None:
    if not date_str:
        return None
    try:
        if re.fullmatch(DAY_PATTERN, date_str):
            return date.fromisoformat(date_str)
    except ValueError as error:
        raise ValueError(f"{date_str!r} is not a real day") from error
    raise ValueError(f"{date_str!r} is not a day written YYYY-MM-DD")


@dataclass(frozen=True)
class DayRange:
    """Inclusive range of UTC dates from ``first`` to ``last``. Either end may be unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def parse(cls, first: str | None = None, last: str | None = None) -> "DayRange":
        """Parse YYYY-MM-DD bounds. A missing or empty value is unbounded; an invalid one raises ``ValueError``."""
        return cls(_parse_date(first), _parse_date(last))

    def days(self) -> list[date]:
        """Return every date in the range. Both bounds must be set and in order."""
        if self.first is None or self.last is None or self.first > self.last:
            raise ValueError(
                f"a first and a last day in order are needed, got {self.first} and {self.last}"
            )
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def includes(self, day: str | None) -> bool:
        """Return whether a YYYY-MM-DD date is in range. A missing date matches only a fully unbounded range."""
        return (
            str(self.first or date.min) <= day <= str(self.last or date.max)
            if day
            else self == ALL_DAYS
        )

    def select_near(self, df: DataFrame) -> DataFrame:
        """Pre-filter on the ISO-8601 string ``ingested_at``, padding the range by one day on each side.

        The padding covers any UTC offset. Unlike a filter on the parsed timestamp, this is pushed down to Parquet.
        """
        if self.first and self.first > date.min:
            df = df.filter(f"ingested_at >= '{self.first - timedelta(1)}'")
        if self.last and self.last < date.max:
            df = df.filter(f"ingested_at < '{self.last + timedelta(1)}~'")
        return df

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``ingested_at`` is in range. Null timestamps match only a fully unbounded range.

        The column is compared directly to allow predicate pushdown to Parquet. If a ``day`` column exists,
        the same bounds are applied to it for partition pruning.
        """
        has_day = "day" in df.columns
        for bound, operator, time_of_day in (
            (self.first, ">=", "00:00:00"),
            (self.last, "<=", "23:59:59.999999"),
        ):
            if bound is not None:
                df = df.filter(
                    f"ingested_at {operator} TIMESTAMP '{bound}T{time_of_day}Z'"
                )
                df = df.filter(f"day {operator} DATE '{bound}'") if has_day else df
        return df


ALL_DAYS = DayRange()
