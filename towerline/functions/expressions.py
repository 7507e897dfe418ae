"""Column expressions.

All of these are built from Spark's own functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of one dwell level: a tenth of a day, in seconds.
SECONDS_PER_LEVEL = 8640
# Mean Earth radius in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0

_WALL_TIME = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sector_code(label: Column | str) -> Column:
    """The last character of a sector label such as ``10452-2``."""
    return F.right(_col(label), F.lit(1))


def second_of_day(ts: Column | str) -> Column:
    """Seconds since the wall-clock midnight of a timestamp's day."""
    ts = _col(ts)
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("long")


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero, as a long."""
    return F.call_function("div", a, b)


def rounded_ratio(a: Column, b: Column) -> Column:
    """``a / b`` rounded to the nearest integer with halves up, for ``a >= 0, b > 0``.

    Computed in integers so that no floating-point tie can round the wrong way.
    """
    return int_div(a * 2 + b, b * 2)


def dwell_level(seconds: Column, days: Column) -> Column:
    """Mean daily dwell in tenths of a day, rounded once and clamped to 1..9."""
    level = rounded_ratio(seconds, days.cast("long") * SECONDS_PER_LEVEL)
    return F.least(F.lit(9), F.greatest(F.lit(1), level)).cast("int")


def parse_wall_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (or with ``T`` for the space) to timestamp_ntz.

    Anything else, or a time that names no real calendar moment, gives null.
    """
    text = _col(text)
    shaped = text.rlike(_WALL_TIME)
    # Once the shape is known, every part sits at a fixed position.
    parts = [F.substring(text, start, length).cast("int")
             for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(shaped, F.try_make_timestamp_ntz(*parts))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres between two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))
