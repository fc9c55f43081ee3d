"""Hour keys, instants and epoch milliseconds.

An hour key is the UTC hour of an instant written ``yyyy-MM-dd-HH``.  Keys sort
in time order as strings, which is what hour-range searches rely on.  Every
function here is computed with integer arithmetic on epoch values and
zone-free dates, so neither the session zone nor the machine zone changes a
result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# The first and last millisecond of the years that four digits can name, 0000 to 9999.
FIRST_MS, LAST_MS = -62_167_219_200_000, 253_402_300_799_999
HOUR_KEY_FORMAT = "yyyy-MM-dd-HH"
# Four digits, dash, two digits, dash, two digits, dash, two digits.
HOUR_KEY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_key(millis) -> Column:
    """UTC hour key of an epoch-millisecond column; null stays null.

    Instants outside the years 0000 to 9999 have no key and give null.
    """
    ms = _col(millis)
    ms = F.when(ms.between(F.lit(FIRST_MS), F.lit(LAST_MS)), ms)
    day = F.floor(ms / F.lit(DAY_MS))
    hour = F.floor(F.pmod(ms, F.lit(DAY_MS)) / F.lit(HOUR_MS))
    return F.when(
        ms.isNotNull(),
        F.concat(
            F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
            F.lit("-"),
            F.lpad(hour.cast("string"), 2, "0"),
        ),
    )


def is_hour_key(key) -> Column:
    """True when ``key`` is a well-formed hour key naming a real UTC hour.

    Null, empty, single-digit fields, other separators, a missing hour, day 30
    of February or hour 24 are all false (never null).
    """
    k = _col(key)
    day_part = F.substring(k, 1, 10)
    hour_part = F.substring(k, 12, 2)
    parsed_day = F.try_to_date(day_part, "yyyy-MM-dd")
    ok = (
        k.rlike(HOUR_KEY_SHAPE)
        & (hour_part.cast("int") <= 23)
        & parsed_day.isNotNull()
        & (F.date_format(parsed_day, "yyyy-MM-dd") == day_part)
    )
    return F.coalesce(ok, F.lit(False))


def hour_start_millis(key) -> Column:
    """Epoch milliseconds at the start of a valid hour key, else null."""
    k = _col(key)
    day = F.unix_date(F.try_to_date(F.substring(k, 1, 10), "yyyy-MM-dd"))
    hour = F.substring(k, 12, 2).cast("long")
    return F.when(
        is_hour_key(k), day.cast("long") * F.lit(DAY_MS) + hour * F.lit(HOUR_MS)
    )


def parse_hour(key) -> Column:
    """The UTC instant (timestamp) at the start of a valid hour key, else null."""
    return F.timestamp_millis(hour_start_millis(key))


def millis_to_instant(millis) -> Column:
    """Instant that lies ``millis`` milliseconds after the epoch."""
    return F.timestamp_millis(_col(millis))


def instant_to_millis(instant) -> Column:
    """Whole epoch milliseconds of an instant; sub-millisecond digits are cut off."""
    return F.unix_millis(_col(instant))


def hours_between(key_from, key_to) -> Column:
    """Signed whole hours from one valid hour key to another."""
    return (
        (hour_start_millis(key_to) - hour_start_millis(key_from)) / F.lit(HOUR_MS)
    ).cast("long")


# ---- driver-side helpers for scalar parameters -------------------------------


def to_millis(value) -> int:
    """Epoch milliseconds of an int, or of an aware or naive-UTC datetime."""
    if isinstance(value, bool):
        raise TypeError("a bound must be an instant or epoch milliseconds")
    if isinstance(value, int):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000
    raise TypeError(f"cannot read an instant from {value!r}")


def key_of(value) -> str:
    """Hour key of a scalar instant: an hour-key string, epoch ms or datetime."""
    if isinstance(value, str):
        check_hour_key(value)
        return value
    ms = to_millis(value)
    return _dt.datetime.fromtimestamp(ms // 1000, _dt.timezone.utc).strftime("%Y-%m-%d-%H")


def check_hour_key(value: str) -> str:
    """Raise ValueError unless ``value`` is a well-formed hour key."""
    import re

    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"malformed hour key: {value!r}")
    try:
        _dt.datetime.strptime(value, "%Y-%m-%d-%H")
    except ValueError as err:
        raise ValueError(f"malformed hour key: {value!r}") from err
    return value
