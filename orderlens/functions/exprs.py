"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four shipping classes, in their canonical spelling.
SHIP_MODES = ["Standard Class", "Second Class", "First Class", "Same Day"]

# Raw dates are text like 5-Jan-16: one- or two-digit day, three-letter English
# month in any letter case, two-digit year of the 2000s.
DMY_PATTERN = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy_date(c: str | Column) -> Column:
    """`D-Mon-YY` text -> date; anything else (other layouts, impossible days,
    empty text) -> null.  The parser is strict about the calendar and reads
    the month name without regard to case; `yy` maps to 20YY."""
    c = col(c)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "d-MMM-yy"))


def normalise_ship_mode(c: str | Column) -> Column:
    """Trim, collapse inner white space, match without case to a canonical
    shipping class; unknown spellings give null."""
    key = F.lower(F.regexp_replace(F.regexp_replace(col(c), r"^\s+|\s+$", ""), r"\s+", " "))
    out = F.lit(None).cast("string")
    for mode in reversed(SHIP_MODES):
        out = F.when(key == mode.lower(), F.lit(mode)).otherwise(out)
    return out


def signed_log1p(c: str | Column) -> Column:
    """sign(x) * ln(1 + |x|): log1p for non-negative values, symmetric below 0."""
    c = col(c).cast("double")
    return F.signum(c) * F.log1p(F.abs(c))


def clip(c: str | Column, lower: Column | float, upper: Column | float) -> Column:
    lo = lower if isinstance(lower, Column) else F.lit(lower)
    hi = upper if isinstance(upper, Column) else F.lit(upper)
    return F.least(F.greatest(col(c), lo), hi)


def safe_ratio(num: str | Column, den: str | Column, zero_value: float | None = None) -> Column:
    """num / den with null for a zero or null denominator (or ``zero_value``)."""
    ratio = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    ratio = F.when(col(den) != 0, ratio)
    return ratio if zero_value is None else F.coalesce(ratio, F.lit(float(zero_value)))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "MM")


def week_start(c: str | Column) -> Column:
    """Monday of the (Monday to Sunday) week of a date."""
    return F.date_trunc("week", col(c)).cast("date")


def weekday_monday0(c: str | Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(col(c))


def harmonic(p: Column, r: Column) -> Column:
    """F1-style harmonic mean with 0/0 -> 0."""
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def ratio_or_zero(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))
