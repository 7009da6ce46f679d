"""Default holiday calendar for retailers that do not supply their own."""

from datetime import date, timedelta

from dateutil.easter import easter
from dateutil.relativedelta import MO, relativedelta
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import TABLE_TYPES, to_ddl
from tillroll.workspace import create_local_dataframe

_SATURDAY = 5


def uk_bank_holidays(
    spark: SparkSession, years: range = range(2000, 2051)
) -> DataFrame:
    """Return the regular bank holidays of England and Wales as a ``holiday_calendar`` table."""
    rows = [
        holiday
        for year in years
        for holiday in sorted(_get_holidays_for_year(year).items())
    ]
    return create_local_dataframe(spark, rows, to_ddl(TABLE_TYPES["holiday_calendar"]))


def _get_holidays_for_year(year: int) -> dict[date, str]:
    first_monday = relativedelta(weekday=MO(1))
    last_monday = relativedelta(weekday=MO(-1))
    holidays = {
        date(year, 1, 1): "New Year's Day",
        easter(year) - timedelta(days=2): "Good Friday",
        easter(year) + timedelta(days=1): "Easter Monday",
        date(year, 5, 1) + first_monday: "Early May Bank Holiday",
        date(year, 5, 31) + last_monday: "Spring Bank Holiday",
        date(year, 8, 31) + last_monday: "Summer Bank Holiday",
        date(year, 12, 25): "Christmas Day",
        date(year, 12, 26): "Boxing Day",
    }
    weekend_holidays = {
        day: name for day, name in holidays.items() if day.weekday() >= _SATURDAY
    }
    for day, name in weekend_holidays.items():
        substitute_day = day
        while substitute_day.weekday() >= _SATURDAY or substitute_day in holidays:
            substitute_day += timedelta(days=1)
        holidays[substitute_day] = f"{name} (substitute day)"
    return holidays
