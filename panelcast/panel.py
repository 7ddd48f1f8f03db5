"""Panel column definitions and the time-based validation split shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lit, when

SPLIT = "train_or_test"


@dataclass(frozen=True)
class Panel:
    """Column names of a long-format table of daily series: the series keys, the date and the target."""

    keys: tuple[str, ...]
    time: str
    target: str

    @property
    def row_key(self) -> list[str]:
        return [*self.keys, self.time]

    def window(self) -> WindowSpec:
        """Return a window partitioned by series and ordered by date."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    def keyed(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null series key or date."""
        for name in self.row_key:
            df = df.filter(col(name).isNotNull())
        return df


SALES = Panel(keys=("store", "item"), time="date", target="sales")


@dataclass(frozen=True)
class Holdout:
    """A time-based split: validate on `start` to `end`, and exclude later dates through `unused_until`.

    The default validation period covers the same months as the forecast horizon, one year earlier.
    """

    start: date = date(2017, 1, 1)
    end: date = date(2017, 3, 31)
    unused_until: date = date(2017, 12, 31)

    def __post_init__(self) -> None:
        if not self.start <= self.end <= self.unused_until:
            raise ValueError(
                f"start, end and unused_until must be in this order: {self}"
            )

    @classmethod
    def from_origin(cls, start: date, end: date) -> Holdout:
        """Create a split that trains only on dates before `start`."""
        return cls(start, end, date.max)

    def contains(self, time_col: str) -> Column:
        return col(time_col).between(_day(self.start), _day(self.end))

    def trains_on(self, time_col: str) -> Column:
        return ~col(time_col).between(_day(self.start), _day(self.unused_until))

    def uses(self, time_col: str) -> Column:
        return (col(time_col) <= _day(self.end)) | (
            col(time_col) > _day(self.unused_until)
        )

    def label(self, time_col: str, otherwise: Column) -> Column:
        """Return the split label: `val` for holdout dates, `no_train` for excluded dates, else `otherwise` (nulls too)."""
        return (
            when(self.contains(time_col), "val")
            .when(~self.uses(time_col), "no_train")
            .otherwise(otherwise)
        )


def _day(day: date) -> Column:
    return lit(day.isoformat()).cast("date")
