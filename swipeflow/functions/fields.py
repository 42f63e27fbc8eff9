"""Field formats of a card transaction, as column expressions.

The feed carries every value as text.  These expressions give each field the
reading the report and the analyses agree on; none of them trims, pads or
validates unless its docstring says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipeflow.schemas import CONVERSION_RATE

# H:MM or HH:MM with hour 0-23 and minute 00-59.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_folded(text: Column | str) -> Column:
    """Text with its letter case removed, so ``Straße`` equals ``STRASSE``.

    Upper-casing first expands letters such as ``ß``.  The dotless ``ı`` has
    no other case form and is kept apart from ``i``; a final ``ς`` becomes ``σ``.
    """
    # Spark would shorten lower(upper(x)) to lower(x); here a step lies between them.
    upper = F.translate(F.upper(F.translate(_col(text), "ı", "\ue000")), "\ue000", "ı")
    return F.translate(F.lower(upper), "ς", "σ")


def date_label(day: Column | str = "Day", month: Column | str = "Month",
               year: Column | str = "Year") -> Column:
    """``Day/Month/Year`` exactly as stored; null parts are skipped."""
    return F.concat_ws("/", _col(day), _col(month), _col(year))


def time_with_seconds(time: Column | str = "Time") -> Column:
    """The stored time with ``:00`` appended; a null time gives ``00``."""
    return F.concat_ws(":", _col(time), F.lit("00"))


# A plain decimal number; casts alone would also read "5d", "NaN" or "Infinity".
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _number_text(text: Column) -> Column:
    """``text`` where it is a plain number, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed)


def _after_prefix(amount: Column | str) -> Column:
    # The feed prefixes amounts with one currency character; whatever that
    # character is, it is dropped, so "12.50" reads as "2.50".
    return _number_text(F.substring(_col(amount), 2, 1 << 30))


def converted_amount(amount: Column | str = "Amount", rate: int = CONVERSION_RATE) -> Column:
    """Amount in the report currency, as a 32-bit float.

    The text after the first character is read as a float and multiplied by
    the rate, also in 32-bit float, so ``$40.81`` gives ``979440.06``.
    Unreadable amounts (``($5.00)``, ``-$5.00``, ``$1,200.00``, ``$``) give
    null and the row is kept.
    """
    return _after_prefix(amount).try_cast("float") * F.lit(rate).cast("float")


# Exact type dollar amounts are read into: every cent of any realistic
# amount, with room for sums over billions of rows.
DOLLARS_DECIMAL = "decimal(38,10)"


def dollars_exact(amount: Column | str = "Amount") -> Column:
    """Amount in dollars as an exact decimal: the text after its first character.

    ``$-7.00`` gives -7.00; refunds written as ``($5.00)`` or ``-$5.00``,
    thousands separators, ``$`` alone and non-numbers give null.  Sums of
    exact amounts do not depend on the order rows are added in, so totals and
    rankings are the same on every run and cluster size.
    """
    return _after_prefix(amount).try_cast(DOLLARS_DECIMAL)


def dollars(amount: Column | str = "Amount") -> Column:
    """Amount in dollars as a double, read as :func:`dollars_exact` reads it."""
    return _after_prefix(amount).try_cast("double")


# Amounts from here on are added as doubles: as decimals their sum could overflow.
HUGE_DOLLARS = 1e17


def sum_dollars(amount: Column | str = "Amount") -> Column:
    """Sum of the readable dollar amounts as a double, exact below ``HUGE_DOLLARS``; 0 when there are none."""
    return _sum_numbers(_after_prefix(amount))


def sum_plain_amounts(amount: Column | str = "Amount") -> Column:
    """Sum of the readable unprefixed amounts, added as :func:`sum_dollars` adds them."""
    return _sum_numbers(_number_text(_col(amount)))


def _sum_numbers(text: Column) -> Column:
    value = text.try_cast("double")
    ordinary = F.when(F.abs(value) < HUGE_DOLLARS, text.try_cast(DOLLARS_DECIMAL).cast("decimal(28,10)"))
    huge = F.when(F.abs(value) >= HUGE_DOLLARS, value)
    return F.coalesce(F.sum(ordinary).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(huge), F.lit(0.0))


def plain_amount(amount: Column | str = "Amount") -> Column:
    """An unprefixed amount (``92.76``) as a double; null if unreadable."""
    return _number_text(_col(amount)).try_cast("double")


def place_name(text: Column | str) -> Column:
    """A city or state in upper case, without surrounding white space."""
    return F.upper(F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", ""))


def int_field(text: Column | str) -> Column:
    """A year, month or day read as an integer after trimming spaces."""
    return F.trim(_col(text)).try_cast("int")


def _time_parts(time: Column | str) -> tuple[Column, Column]:
    # One pattern match validates the time; the parts are then split out
    # without running the pattern again.
    t = _col(time)
    valid = t.rlike(TIME_PATTERN)
    parts = F.split(t, ":")
    return F.when(valid, parts[0].cast("int")), F.when(valid, parts[1].cast("int"))


def hour_of_time(time: Column | str = "Time") -> Column:
    """Hour of an ``H:MM`` or ``HH:MM`` time; null unless the time is valid."""
    return _time_parts(time)[0]


def event_time(year: Column | str = "Year", month: Column | str = "Month",
               day: Column | str = "Day", time: Column | str = "Time") -> Column:
    """The transaction's local time as ``timestamp_ntz``.

    Year, month and day are integers after trimming; the time must be
    ``H:MM`` or ``HH:MM``.  Any missing or unreadable part, or a date that
    does not exist, gives null.
    """
    hour, minute = _time_parts(time)
    return F.try_make_timestamp_ntz(
        years=int_field(year), months=int_field(month), days=int_field(day),
        hours=hour, mins=minute, secs=F.lit(0),
    )


def is_fraud(flag: Column | str = "Is_Fraud") -> Column:
    """True when the flag is exactly ``Yes``; false otherwise, null included."""
    return F.coalesce(_col(flag) == F.lit("Yes"), F.lit(False))


def is_legit(flag: Column | str = "Is_Fraud") -> Column:
    """True when the flag is exactly ``No``; false otherwise, null included."""
    return F.coalesce(_col(flag) == F.lit("No"), F.lit(False))


def dollar_parts(amount: Column | str = "Amount") -> tuple[Column, Column]:
    """A readable dollar amount as an exact decimal or, from ``HUGE_DOLLARS`` on, as a double; the other part is null.

    Both parts can be added up in any order, or in windows, without losing cents.
    """
    value = dollars(amount)
    exact = F.when(F.abs(value) < HUGE_DOLLARS, dollars_exact(amount).cast("decimal(28,10)"))
    return exact, F.when(F.abs(value) >= HUGE_DOLLARS, value)


def signed_amount(amount: Column | str = "Amount") -> Column:
    """A dollar amount in any of the feed's spellings as a double; null if unreadable.

    White space, ``$`` and commas are left out; what remains must be digits with
    optional decimals, after ``-`` or in parentheses if negative: ``($1,200.00)``
    gives -1200 and ``12.50`` gives 12.5.
    """
    plain = F.regexp_replace(_col(amount), r"(?U)[\s$,]", "")
    digits = F.regexp_extract(plain, r"^(?:-?([0-9]+(?:\.[0-9]+)?)|\(([0-9]+(?:\.[0-9]+)?)\))\z", 0)
    value = F.regexp_replace(digits, "[-()]", "").try_cast("double")
    return F.when(digits.startswith("-") | digits.startswith("("), -value).otherwise(value)
