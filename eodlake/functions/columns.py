"""Column expressions shared by every job.

All helpers return ``pyspark.sql.Column`` objects built from Spark built-ins, so
they stay inside whole-stage code generation and never call back into Python.
They are written to be ANSI-safe: nothing here raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing Unicode space separators (category Zs: blank, no-break
# space, ideographic space, ...). Tabs and line breaks are not Zs and are kept.
_EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+\z"

# A trade date: 4-digit year, 1-2 digit month and day separated by '-' or '/',
# optionally followed by a space or 'T' and a clock time. Surrounding blanks
# are allowed.
_DATE_TEXT = (
    r"^[\s\p{Zs}]*(\d{4})[-/](\d{1,2})[-/](\d{1,2})"
    r"(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?[\s\p{Zs}]*$"
)

# A plain decimal number, optionally signed, with an optional exponent
# ("12", "12.50", ".5", "1.057e+10"). Thousands separators, "NaN", "inf",
# "-" and Java-style suffixes such as "1.5d" are not numbers.
_NUMBER_TEXT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing Unicode space characters; case is kept."""
    return F.regexp_replace(col_(c), _EDGE_SPACES, "")


def try_trade_date(c: Column | str) -> Column:
    """Parse trade-date text; NULL unless it is a real year-month-day date.

    Text that is written as Spark writes a date needs no more than a cast. For the
    rest, one regex test and one rewrite to ``y-m-d``; the cast rejects impossible
    calendar dates such as 2019-02-30.
    """
    text = col_(c)
    plain = text.try_cast("date")
    other = F.when(text.rlike(_DATE_TEXT), F.regexp_replace(text, _DATE_TEXT, "$1-$2-$3").try_cast("date"))
    return F.when((F.length(text) == 10) & (plain.cast("string") == text), plain).otherwise(other)


def is_number_text(c: Column | str) -> Column:
    """True when the blank-trimmed text is a plain decimal number."""
    return F.trim(col_(c)).rlike(_NUMBER_TEXT)


def number_value(c: Column | str) -> Column:
    """The blank-trimmed text cast to double, NULL when it does not cast."""
    return F.trim(col_(c)).try_cast("double")


def checked_number(is_number: Column | str, value: Column | str) -> Column:
    """``value`` when the text was a plain number and the value is finite, else NULL."""
    v = col_(value)
    return F.when(col_(is_number) & (F.abs(v) < F.lit(float("inf"))), v)


def try_number(c: Column | str) -> Column:
    """Text to double; NULL for anything that is not a finite plain decimal number.

    As one expression; bulk ingest instead computes :func:`is_number_text`
    and :func:`number_value` in one projection and :func:`checked_number`
    in the next, so that each cast runs once per field.
    """
    return checked_number(is_number_text(c), number_value(c))


def to_whole(c: Column | str) -> Column:
    """Double to bigint, rounding half to even; NULL when out of range."""
    return F.rint(col_(c)).try_cast("bigint")


def rnd(c: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, on the scaled value.

    ``round(x * 10^n) / 10^n``: a double such as 1.005 is really
    1.00499999..., so it rounds to 1.0, not 1.01.
    """
    scale = float(10**places)
    return F.round(col_(c) * F.lit(scale), 0) / F.lit(scale)


def pct_change(new: Column | str, base: Column | str, places: int) -> Column:
    """``(new - base) / base * 100`` rounded to ``places``; NULL unless base > 0."""
    new_c, base_c = col_(new), col_(base)
    return F.when((base_c > 0) & new_c.isNotNull(), rnd((new_c - base_c) / base_c * 100, places))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient, or NULL when the denominator is NULL or zero (never raises)."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def _round_div_half_away(num: Column, den: Column) -> Column:
    """Exact ``num / den`` rounded half away from zero, for DECIMAL(p, 0) inputs."""
    a = F.abs(num) * 2 + den
    b = den * 2
    whole = (a - a % b) / b
    return F.signum(num) * whole.cast("double")


def exact_mean(c: Column | str, scale: int, places: int) -> Column:
    """Mean of the non-NULL values, rounded half away from zero to ``places``.

    Each value is fixed to ``scale`` decimals as an integer and summed as a
    DECIMAL, so the sum is exact and the same whatever the partitioning or
    summation order; the final rounding is done in integer arithmetic. This is
    an algebraic aggregate, so Spark still combines it map-side. Values too
    large for the DECIMAL are summed as doubles and count like all others.
    """
    x = col_(c)
    units = F.round(x * F.lit(float(10**scale)), 0).try_cast("decimal(22,0)")
    total = F.sum(units)
    n = F.count(x)
    large = F.sum(F.when(units.isNull(), x.cast("double")))
    den = (n * F.lit(10 ** (scale - places))).cast("decimal(22,0)")
    rough = (F.coalesce(total.cast("double"), F.lit(0.0)) / F.lit(float(10**scale)) + large) / n
    return F.when(large.isNotNull(), rough).when(n > 0, _round_div_half_away(total, den) / F.lit(float(10**places)))


def rounded_stddev(c: Column | str, places: int = 4) -> Column:
    """Sample standard deviation rounded to ``places``; NULL for fewer than two values."""
    return rnd(F.stddev_samp(col_(c)), places)


def share_pct(part: Column | str, whole: Column | str, places: int | None = None) -> Column:
    """``part * 100 / whole`` as a double, NULL when whole is NULL or 0."""
    ratio = F.try_divide(col_(part).cast("double") * 100, col_(whole).cast("double"))
    return ratio if places is None else rnd(ratio, places)


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month."""
    return F.make_date(col_(year).cast("int"), col_(month).cast("int"), F.lit(1))


def period_key(year: Column | str, month: Column | str) -> Column:
    """``'2020-1'`` style key; NULL when either part is NULL."""
    return F.concat(col_(year).cast("string"), F.lit("-"), col_(month).cast("string"))


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", col_(d)).cast("date")


_DAY_SHIFT = "100000000000000000000"  # 10^20, above the range of a shifted 64-bit hash
_HASH_OFFSET = "9223372036854775808"  # 2^63, makes a signed 64-bit hash non-negative


def date_order(d: Column | str, value: Column | str) -> Column:
    """Ordering key for ``min_by``/``max_by``: the date, then a hash of the value.

    Rows on the same date are ordered by ``xxhash64(value)``, so the row
    picked among tied dates is fixed by the data alone, not by partitioning
    or shuffle order, and a rerun gives the same result. The key is a
    DECIMAL(38,0), which keeps Spark on hash aggregation (a struct key would
    force a sort-based aggregate).
    """
    dec = "decimal(38,0)"
    days = F.unix_date(col_(d)).cast(dec)
    h = F.xxhash64(col_(value)).cast(dec) + F.lit(_HASH_OFFSET).cast(dec)
    return days * F.lit(_DAY_SHIFT).cast(dec) + h


def exact_sum(c: Column | str, scale: int = 6) -> Column:
    """Sum of a double column computed exactly in DECIMAL, returned as a double.

    Each value is taken at ``scale`` decimals, so the total does not depend
    on summation order or partitioning and a rerun reproduces it bit for bit;
    NULL when every input is NULL. Values too large for the DECIMAL are added as
    doubles.
    """
    fixed = col_(c).try_cast(f"decimal(30,{scale})")
    total, large = F.sum(fixed).cast("double"), F.sum(F.when(fixed.isNull(), col_(c).cast("double")))
    return F.when(large.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + large)
