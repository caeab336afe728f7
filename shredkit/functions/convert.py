"""Conversions from extracted text to typed values.

All conversions are total: text that does not fit gives NULL instead of an
error, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, optional fraction, optional Z or +hh:mm / -hh:mm.
_TS = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.(\d+))?(Z|([+-])(\d{2}):(\d{2}))?$"
_INT = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_to_int(text: Column | str) -> Column:
    """'true' becomes 1 and 'false' 0 (case-sensitive), then read as an integer; else NULL."""
    replaced = F.replace(F.replace(_c(text), F.lit("true"), F.lit("1")), F.lit("false"), F.lit("0"))
    return replaced.try_cast("int")


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(_c(text), F.lit(""))


def parse_timestamp_utc(text: Column | str) -> Column:
    """ISO local date-time to a UTC ``timestamp_ntz``; zoned values are shifted to UTC.

    Fraction digits past the sixth are dropped.  Anything else, including
    impossible dates, gives NULL.  The result does not depend on the
    session time zone.
    """
    t = _c(text)
    ok = t.rlike(_TS)
    frac = F.regexp_extract(t, _TS, 4)
    local = F.concat(
        F.regexp_extract(t, _TS, 1), F.lit("T"), F.regexp_extract(t, _TS, 2),
        F.when(frac != "", F.concat(F.lit("."), F.substring(frac, 1, 6))).otherwise(F.lit("")),
    ).try_cast("timestamp_ntz")
    sign = F.regexp_extract(t, _TS, 6)
    hours = F.regexp_extract(t, _TS, 7)
    minutes = F.regexp_extract(t, _TS, 8)
    offset_minutes = F.when(sign == "", F.lit(0)).otherwise(
        (hours.cast("int") * 60 + minutes.cast("int")) * F.when(sign == "-", -1).otherwise(1)
    )
    shifted = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
    return F.when(ok, shifted)


def parse_int(text: Column | str, type_name: str = "int") -> Column:
    """Optionally signed digits within the type's range; else NULL."""
    t = _c(text)
    return F.when(t.rlike(_INT), t.try_cast(type_name))


def parse_decimal(text: Column | str) -> Column:
    """Plain decimal text ('12', '-1.5', '.5') as double; else NULL."""
    t = _c(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def ntz_epoch_micros(ts_ntz: Column) -> Column:
    """Microseconds since the epoch of a UTC ``timestamp_ntz``, independent of the session time zone."""
    seconds = F.unix_date(F.to_date(ts_ntz)).cast("bigint") * 86_400 + F.hour(ts_ntz) * 3_600 + F.minute(ts_ntz) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts_ntz) * 1_000_000).cast("bigint")
