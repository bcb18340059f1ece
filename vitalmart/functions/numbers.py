"""Unit conversions and the database text form of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilojoules per kilocalorie (thermochemical calorie).
KJ_PER_KCAL = 4.184


def millis_to_minutes_truncated(millis: Column) -> Column:
    """Milliseconds to whole minutes, truncated toward zero (90000 -> 1)."""
    return (millis / F.lit(60000)).cast("int")


def millis_to_minutes_half_even(millis: Column) -> Column:
    """Milliseconds to whole minutes, halves to the even minute (90000 -> 2)."""
    return F.bround(millis.cast("decimal(38,6)") / F.lit(60000), 0).cast("int")


def interval_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond precision; NULL if either is NULL."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def interval_minutes_rounded(start: Column, end: Column) -> Column:
    """Seconds rounded to a whole second (halves away from zero), then minutes truncated."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    whole_seconds = F.round(micros.cast("decimal(38,6)") / F.lit(1_000_000), 0)
    return (whole_seconds / F.lit(60)).cast("int")


def interval_minutes_truncated(start: Column, end: Column) -> Column:
    """Seconds divided by 60, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return ((micros - micros % 60_000_000) / 60_000_000).cast("int")


def kilojoules_to_kcal(kj: Column) -> Column:
    """Energy in kilocalories, unrounded."""
    return kj / F.lit(KJ_PER_KCAL)


def pg_double_text(x: Column) -> Column:
    """Shortest round-trip text of a double in PostgreSQL's float8 output style.

    ``95.0`` prints as ``95``, ``5.79`` as ``5.79``; magnitudes from 1e15 or below
    1e-4 use exponent form (``1e+15``, ``1.5e-05``).  Built from Spark's own
    shortest-digit cast, then re-laid out with string functions so it stays
    inside generated code.
    """
    text = F.abs(x).cast("string")
    mantissa_re = r"^([0-9]+)\.([0-9]+)(?:E(-?[0-9]+))?$"
    int_part = F.regexp_extract(text, mantissa_re, 1)
    frac_part = F.regexp_extract(text, mantissa_re, 2)
    exp_text = F.regexp_extract(text, mantissa_re, 3)
    exponent = F.when(exp_text == "", F.lit(0)).otherwise(exp_text.cast("int"))
    all_digits = F.concat(int_part, frac_part)
    stripped_left = F.regexp_replace(all_digits, "^0+", "")
    leading_zeros = F.length(all_digits) - F.length(stripped_left)
    digits = F.regexp_replace(stripped_left, "0+$", "")
    n = F.length(digits)
    # position of the decimal point relative to the first significant digit
    point = F.length(int_part) + exponent - leading_zeros
    sci_exp = point - 1
    tail = F.substring(digits, F.lit(2), n)
    scientific = F.concat(
        F.substring(digits, 1, 1),
        F.when(n > 1, F.concat(F.lit("."), tail)).otherwise(F.lit("")),
        F.lit("e"),
        F.when(sci_exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(sci_exp).cast("string"), 2, "0"),
    )
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n)))
    )
    body = F.when((sci_exp < -4) | (sci_exp >= 15), scientific).otherwise(plain)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .when(digits == "", F.concat(sign, F.lit("0")))
        .otherwise(F.concat(sign, body))
    )
