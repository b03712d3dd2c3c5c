"""Tolerant parsing of the all-text report columns.

Report files carry every value as text, and the text is dirty: ``None``, ``n/a``, ``NaN``,
blanks, padding and fractions in count columns. Two readings exist:

* the strict reading used by every report (a bad value becomes NULL and the row stays), and
* the lenient reading that substitutes a default and truncates fractional counts.

All of them are plain Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Four-digit year, one- or two-digit month and day: the report's yyyy-M-d day format.
DAY_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Characters removed from user ids: the single and the double quote.
ID_QUOTES = "'\""

_LONG_MAX = 9223372036854775807.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: str | Column) -> Column:
    """Trimmed text of an optional sign and digits that fits a 32-bit int, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def finite_double(c: str | Column) -> Column:
    """Trimmed decimal text (optional point and exponent) read as a finite double, else NULL."""
    t = F.trim(_col(c))
    d = F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def lenient_long(c: str | Column, default: int = 0) -> Column:
    """Any finite number, truncated toward zero, if it fits a 64-bit integer; else ``default``.

    Integer text is read exactly; other numbers go through a double and are truncated, so
    ``12.7`` gives 12 and ``-3.9`` gives -3.
    """
    t = F.trim(_col(c))
    exact = F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))
    d = finite_double(t)
    truncated = F.when(F.abs(d) < F.lit(_LONG_MAX), F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)))
    return F.coalesce(exact, truncated.cast("long"), F.lit(default).cast("long"))


def lenient_double(c: str | Column, default: float = 0.0) -> Column:
    """Any finite number, else ``default``."""
    return F.coalesce(finite_double(c), F.lit(float(default)))


def parse_report_date(c: str | Column) -> Column:
    """A ``yyyy-M-d`` day (padded or not) that exists on the calendar, else NULL."""
    t = _col(c)
    return F.when(t.rlike(DAY_TEXT), F.try_to_date(t, "yyyy-M-d"))


def month_of(date_col: str | Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(date_col), "yyyy-MM")


def clean_userid(c: str | Column) -> Column:
    """The id with every single and double quote removed; the store prefix stays."""
    return F.translate(_col(c), ID_QUOTES, "")


def lookup_id(c: str | Column) -> Column:
    """The directory key of an id: the text after its first dot, or the whole id without one."""
    u = _col(c)
    return F.substr(u, F.instr(u, ".") + F.lit(1))
