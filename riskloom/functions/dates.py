"""Date parsing and arithmetic, including dates stored as yyyymmdd numbers."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    datediff,
    dayofmonth,
    expr,
    lit,
    lower,
    make_date,
    nullif,
    regexp_extract,
    try_make_timestamp_ntz,
)

from riskloom.functions.expressions import as_column, quote_identifier

NULL_DATE_SENTINEL = 99999999
DAYS_PER_MONTH = 30.436875


def date_to_int(value: date) -> int:
    return value.year * 10000 + value.month * 100 + value.day


def parse_yyyymmdd(col_name: str) -> Column:
    """Parse a yyyymmdd column as a date. Return null for 99999999, 0 and invalid dates."""
    return expr(parse_yyyymmdd_sql(col_name))


def parse_yyyymmdd_sql(col_name: str) -> str:
    """Return the SQL expression for ``parse_yyyymmdd``.

    The range check avoids a failed parse attempt for common sentinel values.
    """
    column = quote_identifier(col_name)
    year = f"if({column} between 10000101 and 99991231, int({column} div 10000), null)"
    month = f"int({column} div 100 % 100)"
    day = f"int({column} % 100)"
    return f"date(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0))"


def parse_short_date(text: Column | str) -> Column:
    """Parse dd/mm/yy as a date in the years 1969 to 2068. Return null for invalid input."""
    pattern = r"\A([0-9]{2})/([0-9]{2})/([0-9]{2})\z"
    day, month, year = (
        regexp_extract(text, pattern, idx).try_cast("int") for idx in (1, 2, 3)
    )
    midnight = [lit(0)] * 3
    return try_make_timestamp_ntz(1969 + (year + 31) % 100, month, day, *midnight).cast(
        "date"
    )


def age_in_years(birth_date: Column, as_of: date) -> Column:
    """Return the age in completed years, incrementing on the birthday."""
    birth_mmdd = F.month(birth_date) * 100 + dayofmonth(birth_date)
    return (
        as_of.year
        - F.year(birth_date)
        - (birth_mmdd > date_to_int(as_of) % 10000).cast("int")
    )


def calendar_year_diff(start: Column, end: Column) -> Column:
    """Count the calendar year boundaries between two dates."""
    return F.year(end) - F.year(start)


def calendar_month_diff(start: Column, end: Column) -> Column:
    """Count the calendar month boundaries between two dates, ignoring the day of the month."""
    return calendar_year_diff(start, end) * 12 + F.month(end) - F.month(start)


def abs_day_diff(first: Column, second: Column) -> Column:
    return F.abs(datediff(first, second))


def duration_columns(start: Column | str, end: Column | str) -> dict[str, Column]:
    """Return the duration of a period in days, weeks and average-length months."""
    days = datediff(as_column(end), as_column(start))
    return {"days": days, "weeks": days / 7, "months": days / DAYS_PER_MONTH}


MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()


def month_start(text: Column | str) -> Column:
    """Parse a month like 'March-2019' (case-insensitive) to its first day, or null if invalid."""
    pattern = r"\A *([A-Za-z]+)-([0-9]{4}) *\z"
    month_name = regexp_extract(text, pattern, 1)
    year = regexp_extract(text, pattern, 2)
    month = nullif(array_position(lit(MONTH_NAMES), lower(month_name)), lit(0))
    return make_date(nullif(year.try_cast("int"), lit(0)), month.cast("int"), lit(1))
