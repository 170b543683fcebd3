"""The weekly load schedule: run dates and the files expected for each run."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.functions.calendar import delivery_file_name
from salesmart.scratch import create_inline_table

TUESDAY = 1


@dataclass(frozen=True)
class Schedule:
    """A set of run dates. Each run falls on a Tuesday and covers the preceding Monday-to-Sunday week."""

    run_dates: tuple[date, ...]
    regions: tuple[str, ...] = shop.REGIONS

    def __post_init__(self) -> None:
        if not self.run_dates:
            raise ValueError("a schedule needs at least one run date")
        for run_date in self.run_dates:
            if run_date.weekday() != TUESDAY:
                raise ValueError(f"run date {run_date} is not a Tuesday")
        object.__setattr__(self, "run_dates", tuple(sorted(set(self.run_dates))))

    @classmethod
    def between(
        cls, first: date, last: date, regions: Iterable[str] = shop.REGIONS
    ) -> "Schedule":
        """Create a schedule of every Tuesday from ``first`` to ``last``, inclusive."""
        first_tuesday = first + timedelta(days=(TUESDAY - first.weekday()) % 7)
        num_weeks = (last - first_tuesday).days // 7 + 1
        return cls(
            tuple(first_tuesday + timedelta(weeks=week) for week in range(num_weeks)),
            tuple(regions),
        )

    @property
    def first(self) -> date:
        return self.run_dates[0]

    @property
    def last(self) -> date:
        return self.run_dates[-1]

    def __str__(self) -> str:
        if len(self.run_dates) == 1:
            return f"run date {self.first}"
        return f"{len(self.run_dates)} run dates from {self.first} to {self.last}"

    def only(self, run_dates: Iterable[date]) -> "Schedule":
        """Return a copy with the given run dates and the same regions."""
        return replace(self, run_dates=tuple(run_dates))

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``run_date``."""
        return create_inline_table(
            spark, [(run_date,) for run_date in self.run_dates], "run_date date"
        )

    def regional_calendar(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``run_date`` and ``region``."""
        return self.calendar(spark).withColumn(
            "region", F.explode(F.lit(list(self.regions)))
        )

    def expected_files(self, spark: SparkSession) -> DataFrame:
        """Return the ``run_date``, ``file_region`` and ``file_name`` of every expected file."""
        return self.regional_calendar(spark).select(
            "run_date",
            F.col("region").alias("file_region"),
            delivery_file_name("region", "run_date").alias("file_name"),
        )


SHOP_SCHEDULE = Schedule.between(shop.FIRST_RUN, shop.LAST_RUN)
