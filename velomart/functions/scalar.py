"""Column expressions for typing raw text and deriving trip and weather fields.

Everything here returns a built-in Spark `Column`, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
Unreadable text becomes NULL (`try_cast`) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mean Earth radius in metres used by the trip distance.
EARTH_RADIUS_M = 6371000.0
#: Kelvin offset of 0 degrees Celsius.
KELVIN_OFFSET = 273.15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_timestamp(c) -> Column:
    """Text ('yyyy-MM-dd HH:mm:ss[.f]', space or 'T') to a zone-less timestamp; bad text is NULL."""
    return _col(c).try_cast("timestamp_ntz")


def to_timestamp_ms(c) -> Column:
    """Text to a timestamp rounded to the millisecond, halves up."""
    # date_trunc would pass through the session time zone and move times that a clock change skips.
    ts = text_to_timestamp(c)
    day = ts.cast("date").cast("timestamp_ntz")
    return day + (ts - day) / F.lit(1000) * F.lit(1000)  # an interval is divided to whole microseconds, halves up


def float_text_to_int(c) -> Column:
    """Integer text, possibly written as a float ('72.0'), to int, truncating."""
    return _col(c).try_cast("double").try_cast("int")


def text_to_decimal(c, precision: int = 9, scale: int = 6) -> Column:
    """Coordinate text to decimal(9,6), rounding extra digits half up."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def event_date(ts) -> Column:
    return F.to_date(_col(ts))


def minute_offset(start, other) -> Column:
    """Signed minutes from `start` to `other`, counting minute boundaries crossed."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", _col(start)),
                            F.date_trunc("minute", _col(other))).cast("int")


def duration_minutes(sec) -> Column:
    """Whole minutes of a duration in seconds (integer division, toward zero)."""
    s = _col(sec)
    return F.when(s.isNull(), F.lit(None).cast("int")).otherwise(
        (F.signum(s) * F.floor(F.abs(s) / 60)).cast("int"))


def duration_clock(sec) -> Column:
    """Seconds shown as a time of day 'HH:mm:ss', wrapping at 24 hours."""
    s = F.pmod(_col(sec), F.lit(86400))
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), s % 60))


def year_month(ts) -> Column:
    return F.date_format(_col(ts), "yyyyMM")


def period_of_day(ts) -> Column:
    """Morning 6-11, Afternoon 12-17, Evening 18-20, otherwise (NULL too) Night."""
    h = F.hour(_col(ts))
    return (F.when(h.between(6, 11), "Morning")
            .when(h.between(12, 17), "Afternoon")
            .when(h.between(18, 20), "Evening")
            .otherwise("Night"))


def great_circle_m(lat1, lon1, lat2, lon2) -> Column:
    """Distance in metres by the spherical law of cosines.

    Equal points give 0; the acos argument is clamped to [-1, 1] so that
    rounding never yields NaN; any NULL coordinate gives NULL.
    """
    a1, o1, a2, o2 = (_col(x) for x in (lat1, lon1, lat2, lon2))
    r1, r2 = F.radians(a1.cast("double")), F.radians(a2.cast("double"))
    q1, q2 = F.radians(o1.cast("double")), F.radians(o2.cast("double"))
    arg = F.cos(r1) * F.cos(r2) * F.cos(q2 - q1) + F.sin(r1) * F.sin(r2)
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), arg))
    any_null = a1.isNull() | o1.isNull() | a2.isNull() | o2.isNull()
    return (F.when(any_null, F.lit(None).cast("double"))
            .when((a1 == a2) & (o1 == o2), F.lit(0.0))
            .otherwise(F.lit(EARTH_RADIUS_M) * F.acos(clamped)))


def geo_cell(coord) -> Column:
    """Nearest whole degree, halves away from zero (-73.5 gives -74)."""
    return F.round(_col(coord), 0).cast("int")


def rider_age(ts, birth_year) -> Column:
    return F.year(_col(ts)) - _col(birth_year)


def gender_label(code) -> Column:
    c = _col(code)
    return F.when(c == 1, "Male").when(c == 2, "Female").otherwise("Unknown")


# Band labels of the fact table, as the report shows them.
DURATION_BANDS = [(0, 10, "0-10 min"), (11, 20, "11-20 min"), (21, 30, "21-30 min"),
                  (31, 40, "31-40 min"), (41, 50, "41-50 min")]
DURATION_OTHER = "50+"
AGE_BANDS = [(0, 17, "0-17"), (18, 24, "18-24"), (25, 34, "25-34"), (35, 44, "35-44"),
             (45, 54, "45-54"), (55, 64, "55-64")]
AGE_OLDEST = "65+"
AGE_UNKNOWN = "Unknown"
DISTANCE_BANDS = [(0, 1000, "0-1 Km"), (1001, 2000, "1-2 Km"), (2001, 3000, "2-3 Km"),
                  (3001, 4000, "3-4 Km"), (4001, 5000, "4-5 Km")]
DISTANCE_OTHER = "5+"


def _bands(c: Column, bands, otherwise: Column | str) -> Column:
    expr = None
    for lo, hi, label in bands:
        cond = c.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def duration_band(minutes) -> Column:
    """Duration band; anything outside 0-50 minutes, NULL included, is '50+'."""
    return _bands(_col(minutes), DURATION_BANDS, DURATION_OTHER)


def age_band(age) -> Column:
    """Age band; 65 and over '65+', negative or NULL 'Unknown'."""
    a = _col(age)
    return _bands(a, AGE_BANDS, F.when(a >= 65, AGE_OLDEST).otherwise(AGE_UNKNOWN))


def distance_band(metres) -> Column:
    """Distance band with the gaps kept: 1000.5 m, NULL and negatives are '5+'."""
    return _bands(_col(metres), DISTANCE_BANDS, DISTANCE_OTHER)


def sentence_case(s) -> Column:
    """First character upper-cased, the rest left as it is."""
    c = _col(s)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def kelvin_to_celsius(k) -> Column:
    return _col(k) - F.lit(KELVIN_OFFSET)


def weather_key(city_id, ts) -> Column:
    """'<city_id>_<yyyyMMddHHmmss>' with NULL parts written as empty."""
    return F.concat_ws("", _col(city_id).cast("string"), F.lit("_"),
                       F.date_format(_col(ts), "yyyyMMddHHmmss"))


def wkt_point(lon, lat) -> Column:
    """'POINT(lon lat)' with six-decimal parts; a NULL part is written as empty."""
    return F.concat_ws("", F.lit("POINT("), _col(lon).cast("decimal(9,6)").cast("string"), F.lit(" "),
                       _col(lat).cast("decimal(9,6)").cast("string"), F.lit(")"))


def scd_key(keys: list[str], epoch_ms: int) -> Column:
    """Key values and the run's epoch milliseconds joined by '-' (NULL parts skipped)."""
    return F.concat_ws("-", *[F.col(k).cast("string") for k in keys], F.lit(str(epoch_ms)))


def text_point(lon, lat) -> Column:
    """'POINT(lon lat)' of coordinate texts exactly as written; NULL if either is."""
    return F.concat(F.lit("POINT("), _col(lon), F.lit(" "), _col(lat), F.lit(")"))
