"""Column functions for ISO-8601 call times.

Raw times are text. A time is well formed when it matches ``ISO_PATTERN`` and
its fields name a real date and time. Three readings are derived from it:

* the *wall time*: the written date and time with any offset dropped;
* the *instant*: the wall time minus the written offset (naive text counts as
  UTC), used to check that a call ends after it starts;
* the *local time*: the wall time read as UTC and moved to the fixed reporting
  offset, used for every derived calendar column.

All three are ``TIMESTAMP_NTZ`` and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.schema import LOCAL_OFFSET, LOCAL_OFFSET_MINUTES

# Accepted form: YYYY-MM-DD[(T| )HH[:MM[:SS[.digits]]][Z|+HH:MM|-HH:MM]]; a date without an hour has no zone.
ISO_PATTERN = (
    r"^(?!.{10}[Z+-])(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?)?)"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _zone_offset(zone: Column) -> Column:
    """Seconds of a written offset ('' and 'Z' are 0); null when out of range."""
    hh = F.substring(zone, 2, 2).cast("int")
    mm = F.substring(zone, 5, 2).cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return (
        F.when((zone == "") | (zone == "Z"), F.lit(0))
        .when((hh < 24) & (mm < 60), sign * (hh * 3600 + mm * 60))
    )


def _wall_from(base: Column, offset: Column) -> Column:
    """Wall time from the date-time part; an hour without minutes gets ':00' so it parses."""
    text = F.when(F.length(base) == 13, F.concat(base, F.lit(":00"))).otherwise(base)
    # Year 0000 is not a real year in the ISO calendar the rules follow (years start at 0001).
    real_year = F.substring(base, 1, 4) != "0000"
    return F.when((base != "") & real_year & offset.isNotNull(), text.try_cast("timestamp_ntz"))


def with_time_parts(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_wall``, ``<prefix>_off`` and ``<prefix>_inst`` for a time column.

    The text is matched once (one extraction per group) and the parts are
    projected in stages, so each regular expression runs once per row.
    """
    c = F.col(column)
    df = df.withColumns({
        f"{prefix}_base": F.regexp_extract(c, ISO_PATTERN, 1),
        f"{prefix}_zone": F.regexp_extract(c, ISO_PATTERN, 2),
    })
    df = df.withColumn(f"{prefix}_off", _zone_offset(F.col(f"{prefix}_zone")))
    df = df.withColumn(f"{prefix}_wall", _wall_from(F.col(f"{prefix}_base"), F.col(f"{prefix}_off")))
    df = df.withColumn(f"{prefix}_inst", F.timestamp_add("SECOND", -F.col(f"{prefix}_off"), F.col(f"{prefix}_wall")))
    return df.drop(f"{prefix}_base", f"{prefix}_zone")


def offset_seconds(c: Column | str) -> Column:
    """Written UTC offset in seconds: 0 for naive text and ``Z``; null when out of range or not well formed."""
    c = _col(c)
    return F.when(F.regexp_extract(c, ISO_PATTERN, 1) != "", _zone_offset(F.regexp_extract(c, ISO_PATTERN, 2)))


def wall_time(c: Column | str) -> Column:
    """Written date and time with any offset dropped; null unless well formed."""
    c = _col(c)
    return _wall_from(F.regexp_extract(c, ISO_PATTERN, 1), offset_seconds(c))


def is_well_formed(c: Column | str) -> Column:
    """True when the text is an accepted ISO date-time naming a real date and time."""
    return wall_time(c).isNotNull()


def instant(c: Column | str) -> Column:
    """UTC instant of the text as TIMESTAMP_NTZ: wall time minus the written offset."""
    c = _col(c)
    return F.timestamp_add("SECOND", -offset_seconds(c), wall_time(c))


def to_local(wall: Column | str) -> Column:
    """Move a UTC wall time to the fixed reporting offset."""
    return F.timestamp_add("MINUTE", F.lit(LOCAL_OFFSET_MINUTES), _col(wall))


def local_time(c: Column | str) -> Column:
    """Written wall time read as UTC and moved to the reporting offset."""
    return to_local(wall_time(c))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from start to end."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def _fraction_text(ts: Column) -> Column:
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit(""))


def iso_local_text(local: Column | str) -> Column:
    """Render a local time as 'YYYY-MM-DDTHH:MM:SS[.ffffff]+05:30'.

    Six fraction digits appear only when the microseconds are not zero.
    """
    local = _col(local)
    return F.when(
        local.isNotNull(),
        F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), _fraction_text(local), F.lit(LOCAL_OFFSET)),
    )


def naive_utc_text(local: Column | str) -> Column:
    """Render a local time back as naive UTC ISO text, as raw records carry it."""
    utc = F.timestamp_add("MINUTE", F.lit(-LOCAL_OFFSET_MINUTES), _col(local))
    return F.when(utc.isNotNull(), F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss"), _fraction_text(utc)))


def iso_text(t: Column | str) -> Column:
    """Render a TIMESTAMP_NTZ as naive ISO text, six fraction digits only when non-zero."""
    t = _col(t)
    return F.when(t.isNotNull(), F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"), _fraction_text(t)))
