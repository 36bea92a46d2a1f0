"""Column expressions shared by the models, checks and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# English weekday names, Sunday first (Spark's dayofweek numbering 1..7).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

MONEY = T.DecimalType(10, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(col(c))


def clean_upper(c: str | Column) -> Column:
    """Strip U+0020 padding, then upper-case keeping accents. NULL stays NULL."""
    return F.upper(strip_spaces(c))


def default_zip(c: str | Column, default: str = "00000") -> Column:
    """NULL zip prefix becomes the default; '' and short prefixes stay as given."""
    return F.coalesce(col(c), F.lit(default))


def strict_cast(c: str | Column, to: T.DataType | str, what: str) -> Column:
    """Cast that fails the job on a value that does not convert, whatever the ANSI setting.

    Under ANSI mode the cast raises by itself; otherwise the guard raises. NULL input
    stays NULL, and a NaN double becomes NULL as Spark's decimal cast does.
    """
    c = col(c)
    cast = c.cast(to)
    bad = c.isNotNull() & cast.isNull()
    if isinstance(to, (T.DecimalType,)) or (isinstance(to, str) and to.startswith("decimal")):
        bad = bad & ~F.isnan(c.cast("double"))
    return F.when(bad, F.raise_error(F.concat(F.lit(f"cannot convert {what}: "), c.cast("string")))).otherwise(cast)


def parse_time(c: str | Column, what: str, empty_is_null: bool = False) -> Column:
    """Text 'YYYY-MM-DD HH:MM:SS[.fraction]' to a zone-less timestamp, failing on bad text."""
    c = col(c)
    if empty_is_null:
        c = F.nullif(c, F.lit(""))
    # The cast alone would also take a bare year or day and drop a zone offset.
    whole = c.isNull() | c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
    return strict_cast(F.when(whole, c).otherwise(F.concat(F.lit("not a whole time: "), c)), T.TimestampNTZType(), what)


def to_cents(c: str | Column, what: str) -> Column:
    """Double to exact cents, from its shortest decimal form, rounding half away from zero.

    Values of 10^8 or more do not fit decimal(10,2) and fail the job.
    """
    return strict_cast(c, MONEY, what)


def month_text(ts: str | Column) -> Column:
    """'YYYY-MM' of a zone-less time; NULL stays NULL."""
    ts = col(ts)
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def padded_weekday(ts: str | Column) -> Column:
    """English weekday name right-padded to nine characters ('Monday   ')."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.rpad(F.element_at(names, F.dayofweek(col(ts))), 9, " ")


def padded_month(ts: str | Column) -> Column:
    """English month name right-padded to nine characters ('May      ')."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.rpad(F.element_at(names, F.month(col(ts))), 9, " ")


def seconds_with_fraction(ts: str | Column) -> Column:
    """Seconds of the minute including the fraction, as decimal(8,6)."""
    return F.extract(F.lit("SECOND"), col(ts)).cast(T.DecimalType(8, 6))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less time, as a wall-clock count.

    Built from the calendar date and the time of day, which never involve the session
    time zone; Spark's `timestamp_diff` does, for instants that fall into a daylight
    saving gap of that zone.
    """
    ts = col(ts)
    seconds = F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + seconds.cast("long")
    )


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two zone-less times in days, fractions included (seconds / 86400)."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(86_400_000_000.0)


def late_days(delivered: str | Column, estimated: str | Column) -> Column:
    """Calendar days from the estimated day to the delivery day (positive when late)."""
    return F.datediff(F.to_date(col(delivered)), F.to_date(col(estimated)))
