"""Date and time helpers. Weeks run from Monday to Sunday and are identified by their Monday.

Dates are formatted as yyyyMMdd in exports and in the summary. All functions are independent of
the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column, quoted

MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Reject year 0000, which Spark accepts but is not a valid calendar year.
_YYYYMMDD_PATTERN = r"^(?!0000)[0-9]{8}\z"
_MONTH_DAY_YEAR_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parse_date(column_name: str) -> Column:
    """Parse a yyyyMMdd string column as a date, returning null for invalid values."""
    col_sql = quoted(column_name)
    iso_sql = f"concat_ws('-', substr({col_sql}, 1, 4), substr({col_sql}, 5, 2), substr({col_sql}, 7, 2))"
    return F.expr(
        f"if({col_sql} RLIKE r'{_YYYYMMDD_PATTERN}', try_cast({iso_sql} AS DATE), NULL)"
    )


def parse_display_date(column: ColumnOrName) -> Column:
    """Parse a customer-facing month/day/year string as a date, returning null if invalid."""
    text = as_column(column)
    iso_date = F.when(
        text.rlike(_MONTH_DAY_YEAR_PATTERN),
        F.regexp_replace(text, _MONTH_DAY_YEAR_PATTERN, "$3-$1-$2"),
    )
    return iso_date.try_cast("date")


def is_malformed_date(column_name: str) -> Column:
    """Flag strings that are not valid yyyyMMdd dates. Nulls count as missing, not malformed."""
    return as_column(column_name).isNotNull() & parse_date(column_name).isNull()


def format_date(column: ColumnOrName) -> Column:
    """Format a date as a yyyyMMdd string."""
    return F.replace(as_column(column).cast("string"), F.lit("-"))


def week_start(column: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(as_column(column), "week")


def month_start(column: ColumnOrName) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(as_column(column), "month")


def week_label(column: ColumnOrName) -> Column:
    """Return the Monday on or before a date as a yyyyMMdd string."""
    return format_date(week_start(column))


def weeks_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of weeks from `start` to `end`, both of which should be Mondays."""
    return (F.datediff(as_column(end), as_column(start)) / 7).cast("int")


def add_weeks(start: ColumnOrName, weeks: ColumnOrName) -> Column:
    """Return the date that is `weeks` weeks after `start`."""
    return F.date_add(as_column(start), as_column(weeks) * 7)


def _floor_micros(timestamp: ColumnOrName, unit_micros: int) -> Column:
    micros = F.unix_micros(as_column(timestamp))
    return micros - F.pmod(micros, F.lit(unit_micros))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = _floor_micros(timestamp, _MICROS_PER_DAY) / _MICROS_PER_DAY
    return F.date_from_unix_date(F.round(epoch_days).cast("int"))


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def more_than_hours_after(end: ColumnOrName, start: ColumnOrName, hours: int) -> Column:
    """Check whether more than `hours` hours elapsed from `start` to `end`, unaffected by DST."""
    elapsed_micros = F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))
    return elapsed_micros > hours * MICROS_PER_HOUR
