"""Date parsing for the digit fields stored on tape. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewell.functions.text import is_digits, matches

CYCLE_CENTURY = 2000
_MONTH = "(?:0[1-9]|1[0-2])"


def cycle_month(yymm: Column) -> Column:
    """Parse a YYMM cycle key into the first day of that month."""
    year = F.substring(yymm, 1, 2).try_cast("int") + CYCLE_CENTURY
    month = F.substring(yymm, 3, 2).try_cast("int")
    return F.make_date(
        year, F.when(matches(yymm, f"[0-9]{{2}}{_MONTH}"), month), F.lit(1)
    )


def date_from_parts(
    year: Column, month: Column, day: Column, earliest_year: int
) -> Column:
    """Build a date from CCYY, MM and DD strings. Return null if it is invalid or before `earliest_year`."""
    is_well_formed = is_digits(year, 4) & matches(month, _MONTH) & is_digits(day, 2)
    year, month, day = (part.try_cast("int") for part in (year, month, day))
    month_start = F.make_date(
        year, F.when(is_well_formed & (year >= earliest_year), month), F.lit(1)
    )
    return F.when(
        day.between(1, F.dayofmonth(F.last_day(month_start))),
        F.date_add(month_start, day - 1),
    )


def date_from_digits(ccyymmdd: Column, earliest_year: int) -> Column:
    """Parse a CCYYMMDD string into a date. Return null if it is invalid or before `earliest_year`."""
    year = F.substring(ccyymmdd, 1, 4)
    month = F.substring(ccyymmdd, 5, 2)
    return date_from_parts(year, month, F.substr(ccyymmdd, F.lit(7)), earliest_year)


def month_index(date: Column) -> Column:
    """Return the number of calendar months since January of `CYCLE_CENTURY`; consecutive months differ by 1."""
    return (F.year(date) - CYCLE_CENTURY) * 12 + F.month(date) - 1
