"""Column functions that parse untyped drop fields: ids, money, quantities, times.

All of them are built-in Spark expressions and never leave the JVM.  Invalid input gives null instead of failing
the job, also with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import strip

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
_PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# Most ids look like this already, and need no further look.
_CLEAN_NUMBER = r"^(?:0|[1-9][0-9]*)\z"

# Money is held exactly, with 8 fractional digits.
MONEY_TYPE = "decimal(20,8)"


MAX_EXPONENT = 400


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``, a function of a Column.

    Expressions that use a costly input many times (a stripped text matched by
    several patterns) would otherwise recompute it at every use.  Spark interprets
    ``body`` instead of compiling it, which still takes less than half the time of
    compiled code that repeats the work.
    """
    return F.transform(F.array(value), body).getItem(0)


def clean_id(c: Column | str) -> Column:
    """Normalise an id text.

    A decimal number becomes its value truncated toward zero, written as an
    integer without leading zeros ('00123', '123.00' and '123' all give '123';
    '1e3' gives '1000').  Any other text is only stripped, so a blank gives ''
    and case is kept.  Null stays null.  Cleaning a cleaned id returns it.
    """
    return let(strip(c), _clean_stripped_id)


def _clean_stripped_id(s: Column) -> Column:
    # Plain numbers are handled as text so that any length stays exact.
    int_digits = F.regexp_replace(F.regexp_extract(s, r"^[+-]?([0-9]+)", 1), r"^0+", "")
    plain = F.when(int_digits == "", F.lit("0")).when(s.startswith("-"), F.concat(F.lit("-"), int_digits)).otherwise(
        int_digits)
    # An exponent moves the point within the digits.  Text with an exponent above
    # MAX_EXPONENT is kept, so that a short text can't become a huge one.
    exponent = F.coalesce(F.regexp_extract(s, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"),
                          F.when(s.rlike("[eE]-"), F.lit(-1_000_000_000)))
    before = F.regexp_extract(s, r"^[+-]?([0-9]+)", 1)
    digits = F.concat(before, F.regexp_extract(s, r"^[+-]?[0-9]+\.([0-9]*)", 1))
    point = F.greatest(F.length(before) + F.greatest(exponent, F.lit(-1_000_000_000)), F.lit(0))
    moved = F.regexp_replace(F.rpad(digits, point, F.lit("0")), r"^0+", "")
    signed = F.when(moved == "", F.lit("0")).when(s.startswith("-"), F.concat(F.lit("-"), moved)).otherwise(moved)
    truncated = F.when(exponent <= MAX_EXPONENT, signed)
    return (
        F.when(s.rlike(_CLEAN_NUMBER), s)
        .when(s.rlike(_PLAIN_NUMBER), plain)
        .when(s.rlike(DECIMAL_NUMBER), F.coalesce(truncated, s))
        .otherwise(s)
    )


def parse_money(c: Column | str) -> Column:
    """Exact decimal(20,8) value of a decimal-number text, else null.

    Never passes through binary floating point; 'NaN', 'inf', '12,50', 'N/A' and
    other text give null.  More than 8 fractional digits round half away from zero.
    """
    return let(strip(c), lambda s: F.when(s.rlike(DECIMAL_NUMBER), s.try_cast(MONEY_TYPE)))


TOO_LOW = -(1 << 31)


def parse_quantity(c: Column | str) -> Column:
    """Whole quantity: the number truncated toward zero, 0 when it is none.

    A number too large for an int gives 0 as well (``exceeds_int`` finds it); one too far
    below zero gives the least int, so it stays negative.
    """
    def whole(s: Column) -> Column:
        value = F.when(s.rlike(DECIMAL_NUMBER), s.try_cast(MONEY_TYPE))
        fits = F.when(value < 0, F.ceil(value)).otherwise(F.floor(value)).try_cast("int")
        return F.when(fits.isNull() & s.rlike(DECIMAL_NUMBER) & s.startswith("-"), F.lit(TOO_LOW)).otherwise(
            F.coalesce(fits, F.lit(0)))
    return let(strip(c), whole)


def exceeds_int(c: Column | str) -> Column:
    """Whether a text is a number too large for an int."""
    return let(strip(c), lambda s: s.rlike(DECIMAL_NUMBER) & ~s.startswith("-") & F.floor(s.try_cast("double")).try_cast(
        "int").isNull())


def exceeds_money(c: Column | str) -> Column:
    """Whether a text is a number too large for a money value."""
    return let(strip(c), lambda s: s.rlike(DECIMAL_NUMBER) & s.try_cast(MONEY_TYPE).isNull())


def money_text(c: Column | str) -> Column:
    """A money value as the shortest decimal text that reads back as the same
    double, with at least one fractional digit ('-5.0', '-12.34')."""
    d = F.col(c) if isinstance(c, str) else c

    def trim(text: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?[1-9])0+$", "$1"), r"\.0*$", ".0")

    trimmed = trim(d.cast("string"))
    digits = F.regexp_replace(F.regexp_replace(trimmed, r"[-+.]", ""), r"^0+", "")
    # Up to 15 significant digits a decimal round-trips through a double exactly,
    # so its plain text is the shortest form; beyond that the double's own text does, in plain digits.
    return F.when(d.isNull(), F.lit(None).cast("string")).when(
        F.length(digits) <= 15, trimmed
    ).otherwise(trim(d.cast("double").cast("string").cast(MONEY_TYPE).cast("string")))


# Accepted time layouts, matched after stripping and ignoring case:
#   yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or yyyy-MM-ddTHH:mm:ss (optional fraction,
#   optional zone offset that is ignored), yyyy/M/d, and A.B.yyyy or A/B/yyyy
#   with an optional HH:mm, month first when that is a valid date, else day first.
_ISO = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$"
)
# The most frequent layouts of them, which Spark's own cast reads alike and faster.
_PLAIN_ISO = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_YMD_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
_AB_YEAR = r"^([0-9]{1,2})([./])([0-9]{1,2})\2([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2}))?$"

# A matched text is rewritten to its groups behind this marker, so one regex
# evaluation yields every field of a layout.
_MARK = "\u0001"


def _groups(s: Column, pattern: str, groups: list[int]) -> Column:
    """Array of the pattern's groups ('' when a group is absent), or null on no match."""
    rewritten = F.regexp_replace(s, pattern, _MARK + "|".join(f"${g}" for g in groups))
    return F.when(rewritten.startswith(_MARK) & ~s.startswith(_MARK),
                  F.split(F.substring(rewritten, 2, 1 << 30), r"\|", -1))


def _int(parts: Column, i: int) -> Column:
    return F.nullif(parts.getItem(i), F.lit("")).cast("int")


def _make(y, mo, d, h, mi, sec) -> Column:
    ts = F.call_function("try_make_timestamp_ntz", y, mo, d, h, mi, sec)
    # Year 0 and a 60th second are impossible wall-clock times.
    return F.when((y >= 1) & (sec < 60), ts)


def _from_iso(p: Column) -> Column:
    frac = F.substring(F.concat(p.getItem(6), F.lit("000000")), 1, 6)
    sec = F.concat(F.coalesce(F.nullif(p.getItem(5), F.lit("")), F.lit("0")), F.lit("."), frac).cast("decimal(8,6)")
    return _make(_int(p, 0), _int(p, 1), _int(p, 2), F.coalesce(_int(p, 3), F.lit(0)),
                 F.coalesce(_int(p, 4), F.lit(0)), sec)


def _from_ymd(p: Column) -> Column:
    zero = F.lit(0)
    return _make(_int(p, 0), _int(p, 1), _int(p, 2), zero, zero, zero.cast("decimal(8,6)"))


def _from_ab(p: Column) -> Column:
    a, b, y = _int(p, 0), _int(p, 1), _int(p, 2)
    h, mi = F.coalesce(_int(p, 3), F.lit(0)), F.coalesce(_int(p, 4), F.lit(0))
    zero_sec = F.lit(0).cast("decimal(8,6)")
    return F.coalesce(_make(y, a, b, h, mi, zero_sec), _make(y, b, a, h, mi, zero_sec))


def _parse_stripped(s: Column) -> Column:
    iso = let(_groups(s, _ISO, [1, 2, 3, 4, 5, 6, 7]), _from_iso)
    ymd = let(_groups(s, _YMD_SLASH, [1, 2, 3]), _from_ymd)
    ab = let(_groups(s, _AB_YEAR, [1, 3, 4, 5, 6]), _from_ab)
    return F.when(s.rlike(_PLAIN_ISO), s.try_cast("timestamp_ntz")).otherwise(F.coalesce(iso, ymd, ab))


def parse_timestamp(c: Column | str) -> Column:
    """Wall-clock time (timestamp_ntz) of a raw time text, or null when invalid."""
    return let(F.upper(strip(c)), _parse_stripped)
