"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARLIEST = -(1 << 63)
MICROS_PER_SECOND = 1_000_000

# Alert text; the wording says "greater than" although equality alerts too.
ALERT_PREFIX = "Rule violated! "
ALERT_INFIX = " is greater than limit "


def is_finite(col: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return (
        col.isNotNull()
        & ~F.isnan(col)
        & (col != F.lit(float("inf")))
        & (col != F.lit(float("-inf")))
    )


def widen(col: Column) -> Column:
    """A 32-bit amount or limit as the exact double it stands for."""
    return col.cast("double")


def number_text(col: Column) -> Column:
    """Shortest decimal text that parses back to the same double, as Python writes it.

    Plain form (``100.1500015258789``, ``10000000.0``) for decimal exponents
    from -4 to 15, exponent form (``1e+16``, ``1.5e-05``) outside.  Built from
    Spark's own shortest-digit rendering, which switches to exponent form at
    other bounds (``1.0E7``), by moving the decimal point.
    """
    value = col.cast("double")
    text = F.abs(value).cast("string")
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    has_exp = text.contains("E")
    mantissa = F.substring_index(text, "E", 1)
    exp = F.substring_index(text, "E", -1).cast("int")
    # Significant digits: "1.0" -> "1", "1.25" -> "125".
    digits = F.when(mantissa.endswith(".0"), F.substring(mantissa, 1, 1)).otherwise(
        F.regexp_replace(mantissa, "[.]", "")
    )
    n = F.length(digits)
    large_plain = F.when(
        n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    ).otherwise(F.concat(F.substring(digits, F.lit(1), exp + 1), F.lit("."), F.substring(digits, exp + 2, n)))
    small_plain = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    scientific = F.concat(
        F.substring(digits, 1, 1),
        F.when(n > 1, F.concat(F.lit("."), F.substring(digits, F.lit(2), n))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    body = (
        F.when(~has_exp, text)
        .when((exp >= 7) & (exp <= 15), large_plain)
        .when((exp >= -4) & (exp <= -1), small_plain)
        .otherwise(scientific)
    )
    return F.when(value.isNull(), F.lit(None)).otherwise(F.concat(sign, body))


def alert_message(agg_value: Column, rule_amount: Column) -> Column:
    """'Rule violated! <aggregate> is greater than limit <limit>'."""
    return F.concat(
        F.lit(ALERT_PREFIX), number_text(agg_value), F.lit(ALERT_INFIX), number_text(rule_amount)
    )


def alert_timestamp(now_s: int | None = None) -> Column:
    """Processing clock in whole epoch seconds, or the fixed clock ``now_s``.

    ``current_timestamp`` is evaluated once per query (and once per
    micro-batch on a stream), so all rows of one run share the same value.
    """
    if now_s is not None:
        return F.lit(int(now_s)).cast("long")
    return F.unix_seconds(F.current_timestamp())


def processing_clock() -> Column:
    """Whole-second processing clock, one value per query run or micro-batch."""
    return F.unix_seconds(F.current_timestamp())


def arrival_second(seq: Column) -> Column:
    """Whole epoch second of an arrival time given in microseconds."""
    return F.floor(seq / F.lit(MICROS_PER_SECOND)).cast("long")


def arrival_day(seq: Column) -> Column:
    """UTC calendar day of an arrival time given in microseconds."""
    return F.to_date(F.timestamp_micros(seq))


def floor_div(value: Column, width: int) -> Column:
    """``value / width`` rounded down, exact for all 64-bit numbers."""
    return F.call_function("div", value, F.lit(width)) - (value % F.lit(width) < 0).cast("int")


def window_start(created_at: Column, duration: Column) -> Column:
    """First event second inside a trailing window; the smallest 64-bit number if it would lie below that."""
    length = duration.cast("long")
    return F.greatest(created_at.cast("long"), F.lit(EARLIEST) + length) - length


def timer_ms(created_at: Column) -> Column:
    """Event-time timer a stored transaction sets, in milliseconds; null for dates beyond 64 bits."""
    return F.try_multiply(created_at.cast("long"), F.lit(1000).cast("long"))


def evict_before_ms(created_at: Column, duration: Column) -> Column:
    """Rows with ``created_at * 1000`` below this are expired by the timer."""
    return F.try_multiply(window_start(created_at, duration), F.lit(1000).cast("long"))


def amount_whole(amount: Column) -> Column:
    """Integral part of an amount (floor), exact in double arithmetic."""
    return F.floor(amount.cast("double")).cast("double")


def amount_fraction(amount: Column) -> Column:
    """Fractional part of an amount, ``amount - floor(amount)``, exact.

    Splitting 32-bit amounts into whole and fractional parts keeps both partial
    sums exact in double arithmetic, so a window sum is the correctly rounded
    exact sum whatever order Spark adds the rows in.
    """
    widened = amount.cast("double")
    return widened - F.floor(widened).cast("double")
