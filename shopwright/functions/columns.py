"""Scalar column helpers. All are built-in Spark expressions, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000
EPOCH_TEXT = "1970-01-01 00:00:00"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def title_case(col: str | Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower the rest.

    Letters are Unicode letters; every other character is kept as it is, so
    'SÃO d'oeste' becomes 'São D'Oeste' and '4o centenario' becomes '4O Centenario'.
    ``initcap`` only splits on spaces, so the text is cut into letter and non-letter runs.
    """
    runs = F.regexp_extract_all(_c(col), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"),
                                               F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
                        .otherwise(r))
    return F.when(_c(col).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def key_to_string(col: str | Column) -> Column:
    """Integer zip prefix as text (leading zeros were lost in the source)."""
    return _c(col).cast("long").cast("string")


def place_key(state: str | Column, city: str | Column) -> Column:
    """'state,city', null when either part is null."""
    return F.concat(_c(state), F.lit(","), _c(city))


def parse_ts(col: str | Column) -> Column:
    """Text 'YYYY-MM-DD HH:MM:SS' to a naive timestamp."""
    return F.to_timestamp_ntz(_c(col), F.lit(TS_FORMAT))


def is_bad_ts(col: str | Column) -> Column:
    """True for non-null text that is not a valid 'YYYY-MM-DD HH:MM:SS' timestamp."""
    c = _c(col)
    shape = c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(c, F.lit(TS_FORMAT))
    return c.isNotNull() & ~(F.coalesce(shape, F.lit(False)) & parsed.isNotNull())


def gap_micros(start: str | Column, end: str | Column) -> Column:
    """Signed duration end - start in microseconds."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def floor_days(micros: str | Column) -> Column:
    """Whole days rounded down, so minus one hour is -1."""
    m = _c(micros)
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def add_micros(ts: str | Column, micros: str | Column) -> Column:
    """Timestamp plus a duration in microseconds (null if either is null)."""
    return F.timestamp_add("MICROSECOND", _c(micros), _c(ts))


def round_to_second(ts: str | Column) -> Column:
    """Nearest whole second, ties to even."""
    epoch = F.lit(EPOCH_TEXT).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, _c(ts))
    return F.timestamp_add("MICROSECOND", F.bround(micros, -6), epoch)


def negate_above(col: str | Column, limit: float) -> Column:
    """Flip the sign of values above ``limit``."""
    c = _c(col)
    return F.when(c > limit, -c).otherwise(c)


def outside_bounds(lat: str | Column, lng: str | Column) -> Column:
    """True when a point lies outside the country box (west of -73, east of -34, south of -33)."""
    la, lo = _c(lat), _c(lng)
    return F.coalesce((lo < -73) | (lo > -34) | (la < -33), F.lit(False))


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """part * 100 / whole, unrounded; null when whole is 0 or null."""
    return F.try_divide(_c(part) * F.lit(100.0), _c(whole))


def nan_to_null(col: str | Column) -> Column:
    """Doubles: NaN becomes null so comparisons behave as in the source data."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def date_stamp(d: str | Column) -> Column:
    """Unpadded day_month_year label, e.g. 5_3_2024."""
    return F.date_format(_c(d), "d_M_yyyy")


def hours_between(start: str | Column, end: str | Column) -> Column:
    return gap_micros(start, end) / F.lit(3_600_000_000.0)


def days_between(start: str | Column, end: str | Column) -> Column:
    return gap_micros(start, end) / F.lit(float(MICROS_PER_DAY))
