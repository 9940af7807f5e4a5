"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Unicode-aware edge whitespace: spaces, tabs, line breaks and the other separators.
_EDGE_SPACE = r"^[\s\x1C-\x1F\x{85}\p{Z}]+|[\s\x1C-\x1F\x{85}\p{Z}]+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    d = col_of(den)
    return F.when(d == 0, F.lit(0.0)).otherwise(ratio(num, d))


def money(c: str | Column) -> Column:
    return col_of(c).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Sum of a money column, kept at two decimals whatever the row count."""
    return F.sum(col_of(c)).cast(MONEY)


def money_sum0(c: str | Column) -> Column:
    return F.coalesce(money_sum(c), F.lit(0).cast(MONEY))


def trim_all(c: str | Column) -> Column:
    """Strip every kind of leading and trailing white space, not only ASCII spaces."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def is_blank(c: str | Column) -> Column:
    x = col_of(c)
    return x.isNull() | (trim_all(x) == "")


def date_key(c: str | Column) -> Column:
    """yyyyMMdd integer key of a date or timestamp."""
    return F.date_format(col_of(c), "yyyyMMdd").cast("int")


def month_key(c: str | Column) -> Column:
    return F.date_format(col_of(c), "yyyy-MM")


def weekday_monday1(c: str | Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return ((F.dayofweek(col_of(c)) + 5) % 7) + 1


def monday_week(c: str | Column) -> Column:
    """Week of year counting Mondays from 1 January up to the day (0-53)."""
    d = col_of(c)
    return F.floor((F.dayofyear(d) + 7 - weekday_monday1(d)) / 7).cast("int")


def minmax(c: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """(x - min) / (max - min), 0 when the column is constant."""
    x, a, b = col_of(c), col_of(lo), col_of(hi)
    return F.when(b == a, F.lit(0.0)).otherwise((x - a) / (b - a))


# Right-closed retail price bands: upper edge and label, in ascending order.
PRICE_BANDS = [(100, "0-100"), (300, "101-300"), (500, "301-500")]
PRICE_BAND_TOP = "501+"


def price_band(c: str | Column, bands=PRICE_BANDS, top: str = PRICE_BAND_TOP) -> Column:
    x = col_of(c)
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for edge, label in bands:
        expr = expr.when(x <= edge, F.lit(label))
    return expr.otherwise(F.lit(top))


def first_number(c: str | Column) -> Column:
    """First signed decimal in a display text after dropping commas; NULL if none."""
    text = F.regexp_replace(col_of(c), ",", "")
    found = F.regexp_extract(text, r"([+-]?\d+(\.\d+)?)", 1)
    return F.when(found == "", F.lit(None).cast("double")).otherwise(found.try_cast("double"))


def status_flag(c: str | Column, value: str) -> Column:
    return F.when(col_of(c) == value, 1).otherwise(0)
