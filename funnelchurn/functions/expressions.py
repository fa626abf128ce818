"""Column expressions shared by the operators. All are built-in Spark SQL functions, so they stay
inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal numbers: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# All forms in which programs write floating-point numbers.
ANY_NUMBER = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: Column | str) -> Column:
    """Text without surrounding white space (spaces, tabs and line breaks)."""
    return F.trim(col_of(c), F.lit(" \t\n\r\x0b\x0c"))


def trim_to_null(c: Column | str) -> Column:
    """Trim surrounding white space; empty text becomes null."""
    t = stripped(c)
    return F.when(t != "", t)


def trim_lower_to_null(c: Column | str) -> Column:
    """Trim, lower-case; empty text becomes null."""
    return F.lower(trim_to_null(c))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = col_of(c)
    return c.isNull() | (stripped(c) == "")


def parse_plain_number(c: Column | str) -> Column:
    """Read trimmed text as a double when it is a plain decimal number, else null.

    A pattern guard comes first because ``try_cast`` also accepts forms such as ``1d``.
    """
    t = stripped(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def canonical_choice(c: Column | str, spellings: list[str]) -> Column:
    """Match trimmed text ignoring case against ``spellings`` and write the listed spelling.

    Empty or null gives null; any other value is kept trimmed.
    """
    t = trim_to_null(c)
    expr = None
    for s in spellings:
        cond = F.lower(t) == s.lower()
        expr = F.when(cond, F.lit(s)) if expr is None else expr.when(cond, F.lit(s))
    return expr.otherwise(t) if expr is not None else t


def safe_ratio(num: Column | str, den: Column | str, default: float | None = 0.0) -> Column:
    """``num / den`` when ``den > 0``; ``default`` when ``den <= 0``; null when either is null."""
    num, den = col_of(num), col_of(den)
    out = F.when(den > 0, num.cast("double") / den)
    if default is not None:
        out = out.when(den <= 0, F.lit(float(default)))
    return out


def percent_text(rate: Column | str, digits: int = 1) -> Column:
    """``rate * 100`` rounded half-to-even to ``digits`` decimals, trailing zeros and point
    dropped: 0.0625 -> ``6.2``, 1 -> ``100``. Null stays null."""
    pattern = "0." + "#" * digits if digits > 0 else "0"
    return F.call_function("format_number", col_of(rate) * F.lit(100.0), F.lit(pattern))


def percent_label(rate: Column | str, digits: int = 1, missing: str = "N/A") -> Column:
    """Percent text with a ``%`` sign; ``missing`` when the rate is null."""
    return F.coalesce(F.concat(percent_text(rate, digits), F.lit("%")), F.lit(missing))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def presence_flag(c: Column | str) -> Column:
    """1 when the value is present, else 0."""
    return col_of(c).isNotNull().cast("int")
