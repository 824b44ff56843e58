"""Column expressions shared by the ingest, model and report jobs.

Every function takes and returns ``pyspark.sql.Column`` objects built from
built-in functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number token as it may appear unquoted in a log line.
_NUMBER_TOKEN = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"
_FRACTIONAL = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
_INTEGER = r"^-?[0-9]+$"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_KEY = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

OPEN_END = "9999-12-31"


def exact_text(parsed: Column, line: Column, key: str) -> Column:
    """Text of a JSON value, keeping the spelling of unquoted fractional numbers.

    Spark's JSON reader renders an unquoted ``12.50`` as ``12.5``.  When the
    parsed text looks like such a number, the original token is taken from
    the line instead; every other value is returned as parsed.
    """
    if not _KEY.match(key):
        raise ValueError(f"unsupported JSON key {key!r}")
    raw = F.regexp_extract(line, f'"{key}"\\s*:\\s*{_NUMBER_TOKEN}\\s*[,}}]', 1)
    fractional = (parsed.contains(".") | parsed.contains("E")) & parsed.rlike(_FRACTIONAL)
    return F.when(fractional, F.coalesce(F.nullif(raw, F.lit("")), parsed)).otherwise(parsed)


def as_bigint(text: Column, missing: int | None = 0) -> Column:
    """Integer text (bare or quoted) as bigint.

    Missing, null or empty values give ``missing``; any other text that is
    not an integer, fractions included, gives NULL.
    """
    default = F.lit(missing).cast("bigint")
    return (
        F.when(text.isNull() | (text == ""), default)
        .when(text.rlike(_INTEGER), text.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def as_decimal(text: Column, precision: int = 10, scale: int = 4) -> Column:
    """Numeric text as an exact decimal; empty or non-numeric text gives NULL."""
    return text.try_cast(f"decimal({precision},{scale})")


def as_score(text: Column, missing_zero: bool = False) -> Column:
    """Score text rounded half-up to one place as ``decimal(4,1)``.

    Values of 1000 and above do not fit and give NULL.  With ``missing_zero``
    a missing or empty value reads as 0.0.
    """
    score = text.try_cast("decimal(4,1)")
    if missing_zero:
        return F.when(text.isNull() | (text == ""), F.lit(0).cast("decimal(4,1)")).otherwise(score)
    return score


def as_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``; other text gives NULL."""
    return F.when(text.rlike(_TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def mask_name(name: Column) -> Column:
    """First character of a name followed by ``xx``; NULL for NULL or empty names."""
    return F.when(name.isNull() | (name == ""), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(name, 1, 1), F.lit("xx"))
    )


def mask_phone(phone: Column) -> Column:
    """Characters 1-3, five asterisks, characters 8-11; NULL when shorter than 11."""
    return F.when(phone.isNull() | (F.char_length(phone) < 11), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(phone, 1, 3), F.lit("*****"), F.substring(phone, 8, 4))
    )


def mask_password(_password: Column) -> Column:
    """Passwords are never stored: every row gets six asterisks."""
    return F.lit("******")


# Registration source codes and their names.
REG_SOURCE_NAMES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}


def reg_source_name(regsource: Column) -> Column:
    """Name of a registration source code; anything unknown, NULL included, is ``other``."""
    expr = None
    for code, name in REG_SOURCE_NAMES.items():
        expr = (F.when if expr is None else expr.when)(regsource == code, name)
    return expr.otherwise("other")


def day_to_date(dt: Column) -> Column:
    """``yyyyMMdd`` day key as ``yyyy-MM-dd`` text."""
    return F.concat_ws("-", F.substring(dt, 1, 4), F.substring(dt, 5, 2), F.substring(dt, 7, 2))


def day_to_date_text(day: str) -> str:
    """Python twin of :func:`day_to_date` for job parameters."""
    if not re.fullmatch(r"[0-9]{8}", day):
        raise ValueError(f"day must be yyyyMMdd, got {day!r}")
    return f"{day[:4]}-{day[4:6]}-{day[6:]}"


def day_key(dt: Column) -> Column:
    """``yyyyMMdd`` text as a date (NULL when it is not a valid day)."""
    return F.when(dt.rlike(r"^[0-9]{8}$"), day_to_date(dt).try_cast("date"))


# Score bands of the paper reports: label, exclusive lower bound, inclusive upper bound.
SCORE_BANDS = [("0-20", None, 20), ("20-40", 20, 40), ("40-60", 40, 60), ("60-80", 60, 80), ("80-100", 80, 100)]


def score_band(score: Column) -> Column:
    """Band label of a score: ``0-20`` for [0, 20], then (20, 40] ... (80, 100]; else NULL."""
    expr = None
    for label, low, high in SCORE_BANDS:
        cond = (score >= 0) if low is None else (score > low)
        cond = cond & (score <= high)
        expr = (F.when if expr is None else expr.when)(cond, label)
    return expr


def ratio_half_up(numerator: Column, denominator: Column, places: int = 2, precision: int = 4) -> Column:
    """``numerator / denominator`` of two non-negative counts, rounded half-up exactly.

    Integer arithmetic (floor((2*10^p*n + d) / 2d)) avoids the double rounding
    of a floating point or low-scale decimal division.
    """
    scale = 10**places
    n = numerator.cast("decimal(20,0)")
    d = denominator.cast("decimal(20,0)")
    units = F.floor((n * (2 * scale) + d) / (d * 2))
    return F.when(d > 0, (units.cast("decimal(20,0)") / scale).cast(f"decimal({precision},{places})"))


def mean_half_up(total: Column, count: Column, places: int, target: str) -> Column:
    """Mean from an exact sum and a count, rounded half-up to ``places``.

    The division runs at a high decimal scale, so rounding once gives the
    exactly rounded mean (``avg`` keeps only a few extra places).
    """
    return F.when(
        count > 0,
        F.round(total.cast("decimal(24,4)") / count.cast("decimal(20,0)"), places).cast(target),
    )
